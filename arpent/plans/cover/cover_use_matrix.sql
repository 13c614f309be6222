-- Cover codes crossed with use codes.
SELECT
    cs24, us24,
    count(*) AS n_polygones,
    coalesce(sum(area), 0) / 10000 AS surface_ha,
    surface_ha / nullif(sum(surface_ha) OVER (PARTITION BY cs24), 0) AS part_of_cover,
    surface_ha / nullif(sum(surface_ha) OVER (PARTITION BY us24), 0) AS part_of_use,
    row_number() OVER (PARTITION BY cs24 ORDER BY surface_ha DESC, us24) = 1 AS is_main_use
FROM land_cover
GROUP BY cs24, us24
