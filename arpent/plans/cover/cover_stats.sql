-- Polygon count, hectares and area share for every cover code.
SELECT
    cs24 AS code,
    regexp_extract(cs24, '^CS[0-9]+') AS cs_top,
    count(*) AS n_polygones,
    sum(area) / 10000 AS surface_ha,
    sum(area) / nullif(sum(sum(area)) OVER (), 0) AS part_surface,
    row_number() OVER (ORDER BY sum(area) DESC, cs24) AS pos
FROM land_cover
GROUP BY cs24
