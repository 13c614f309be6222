-- The labelled, coloured features of the default commune's parcel maps.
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
),
chapters AS (
    SELECT nom_chapitre AS chapter, row_number() OVER (ORDER BY nom_chapitre) AS pos
    FROM crop_dictionary
    WHERE nom_chapitre IS NOT NULL
    GROUP BY nom_chapitre
)
SELECT
    file_id, feature_no,
    coalesce(nom_culture, k) AS nom_culture,
    coalesce(nom_chapitre, 'Non classé') AS nom_chapitre,
    s AS surface_ha,
    coalesce(pos, (SELECT count(*) + 1 FROM chapters))::INTEGER AS slot
FROM features
LEFT JOIN last_entries ON k = code_culture
LEFT JOIN chapters ON chapter = coalesce(nom_chapitre, 'Non classé')
WHERE nom_officiel = 'Quervalle-l''Étang'
