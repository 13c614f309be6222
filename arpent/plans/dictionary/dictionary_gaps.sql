-- Crop codes that are unknown, repeated, unused or in order.
WITH used AS (
    SELECT code_cultu AS code, count(*) AS n, sum(area) AS area FROM parcels GROUP BY ALL
),
listed AS (
    SELECT code_culture AS code, count(*) AS n FROM crop_dictionary GROUP BY ALL
)
SELECT
    code,
    CASE
        WHEN listed.n IS NULL THEN 'unknown'
        WHEN listed.n > 1 THEN 'repeated'
        WHEN used.n IS NULL THEN 'unused'
        ELSE 'ok'
    END AS status,
    coalesce(listed.n, 0) AS n_entries,
    coalesce(used.n, 0) AS n_parcelles,
    coalesce(area, 0) / 10000 AS surface_ha
FROM used
FULL JOIN listed USING (code)
WHERE code IS NOT NULL
