-- The land that went from each cover group to each other, per period.
WITH moves (from_year, to_year, from_code, to_code, area) AS (
    SELECT 2005, 2015, cs05, cs15, area FROM land_cover
    UNION ALL SELECT 2015, 2021, cs15, cs21, area FROM land_cover
    UNION ALL SELECT 2021, 2024, cs21, cs24, area FROM land_cover
    UNION ALL SELECT 2005, 2024, cs05, cs24, area FROM land_cover
)
SELECT
    from_year, to_year,
    regexp_extract(from_code, '^CS[0-9]+') AS from_group,
    regexp_extract(to_code, '^CS[0-9]+') AS to_group,
    count(*) AS n_polygones,
    coalesce(sum(area), 0) / 10000 AS surface_ha,
    surface_ha / nullif(sum(surface_ha) OVER (PARTITION BY from_year, to_year, from_group), 0) AS part_of_origin
FROM moves
GROUP BY from_year, to_year, from_group, to_group
