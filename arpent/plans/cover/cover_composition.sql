-- Cover groups ranked by area.
SELECT
    regexp_extract(cs24, '^CS[0-9]+') AS cs_top,
    count(*) AS n_polygones,
    coalesce(sum(area), 0) / 10000 AS surface_ha,
    row_number() OVER (ORDER BY surface_ha DESC, cs_top) AS pos
FROM land_cover
GROUP BY cs_top
