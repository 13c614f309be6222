-- The parcels of each published parcel map, largest first.
WITH files AS (
    SELECT * EXCLUDE (geojson), try_cast(geojson AS JSON) AS body FROM feature_files WHERE layer = 'parcels'
),
elements AS (
    SELECT
        * EXCLUDE (body),
        unnest(body -> '$.features[*]') AS feature,
        generate_subscripts(body -> '$.features[*]', 1)::INTEGER AS feature_no
    FROM files
    WHERE (body ->> 'type') = 'FeatureCollection'
),
features AS (
    SELECT
        *,
        if(json_type(feature, '$.properties.k') = 'VARCHAR', feature ->> '$.properties.k', NULL) AS k,
        try_cast((feature -> '$.properties.s')::VARCHAR AS DOUBLE) AS s
    FROM elements
),
last_entries AS (
    SELECT * FROM crop_dictionary QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY code_culture)
)
SELECT
    file_id,
    (row_number() OVER (PARTITION BY file_id ORDER BY s DESC, feature_no))::INTEGER AS pos,
    nom_officiel AS commune,
    k AS code_cultu,
    coalesce(nom_culture, k) AS nom_culture,
    CASE
        WHEN nom_chapitre = 'Herbages semés, regains et mélanges de courte durée' THEN 'Herbages semés'
        WHEN length(nom_chapitre) > 32 THEN left(nom_chapitre, 30) || '…'
        ELSE coalesce(nom_chapitre, 'Autres')
    END AS chapitre,
    s AS surface_ha
FROM features
LEFT JOIN last_entries ON k = code_culture
