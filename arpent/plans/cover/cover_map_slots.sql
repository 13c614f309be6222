-- The colour slot of each mapped land-cover polygon.
WITH ranked AS (
    SELECT
        regexp_extract(cs24, '^CS[0-9]+') AS cs_top,
        row_number() OVER (ORDER BY coalesce(sum(area), 0) DESC, cs_top) AS pos
    FROM land_cover
    GROUP BY cs_top
)
SELECT polygon_id, cs24, coalesce((pos - 1) % 6 + 1, 0)::INTEGER AS slot
FROM land_cover
LEFT JOIN ranked ON left(cs24, 3) = cs_top
WHERE geom IS NOT NULL
