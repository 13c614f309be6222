-- The polygons of each published land-cover map, largest first.
WITH files AS (
    SELECT * EXCLUDE (geojson), try_cast(geojson AS JSON) AS body FROM feature_files WHERE layer = 'cover'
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
        if(json_type(feature, '$.properties.u') = 'VARCHAR', feature ->> '$.properties.u', NULL) AS u,
        try_cast((feature -> '$.properties.s')::VARCHAR AS DOUBLE) AS s
    FROM elements
)
SELECT
    file_id,
    (row_number() OVER (PARTITION BY file_id ORDER BY s DESC, feature_no))::INTEGER AS pos,
    nom_officiel AS commune,
    k AS cs,
    u AS us,
    s AS surface_ha
FROM features
