-- The box around all coordinates of each readable map file.
WITH files AS (
    SELECT file_id, nom_officiel, try_cast(geojson AS JSON) AS body FROM feature_files
),
axes AS (
    SELECT
        file_id,
        nom_officiel AS commune,
        json_array_length(body, 'features')::INTEGER AS n_features,
        array_to_string(body ->> '$.features[*].geometry.coordinates', '') AS coordinates,
        regexp_extract_all(coordinates, '\[([-0-9][^,]*),', 1)::DOUBLE[] AS lon,
        regexp_extract_all(coordinates, '\[[-0-9][^,]*,([^,\]]*)', 1)::DOUBLE[] AS lat
    FROM files
    WHERE (body ->> 'type') = 'FeatureCollection' AND json_type(body, 'features') = 'ARRAY'
)
SELECT
    file_id, commune, n_features,
    list_min(lon) AS west,
    list_min(lat) AS south,
    list_max(lon) AS east,
    list_max(lat) AS north
FROM axes
