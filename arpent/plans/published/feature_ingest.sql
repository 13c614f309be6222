-- One row per feature of the readable map files.
WITH files AS (
    SELECT * EXCLUDE (geojson), try_cast(geojson AS JSON) AS body FROM feature_files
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
    file_id, feature_no, layer, campaign, nom_officiel, k, u, s,
    feature ->> '$.geometry.type' AS geometry_type,
    -- Only a coordinate pair opens with a number.
    coalesce(len(regexp_extract_all(feature ->> '$.geometry.coordinates', '\[[-0-9]')), 0)::INTEGER AS n_points
FROM features
