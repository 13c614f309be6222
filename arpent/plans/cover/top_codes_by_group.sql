-- The fifteen largest codes of every cover group.
SELECT
    regexp_extract(cs24, '^CS[0-9]+') AS cs_top,
    row_number() OVER (PARTITION BY cs_top ORDER BY coalesce(sum(area), 0) DESC, cs24) AS pos,
    cs24 AS code,
    count(*) AS n_polygones,
    coalesce(sum(area), 0) / 10000 AS surface_ha
FROM land_cover
GROUP BY cs24
QUALIFY pos <= 15
