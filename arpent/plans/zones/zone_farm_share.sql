-- Each commune's declared farmland against all its mapped land.
WITH farms AS (
    SELECT nom_officiel AS commune, count(*) AS n, sum(area) / 10000 AS farm_ha FROM parcels GROUP BY ALL
),
land AS (
    SELECT nom_officiel AS commune, count(*) AS n, sum(area) / 10000 AS cover_ha FROM land_cover GROUP BY ALL
)
SELECT
    commune,
    coalesce(farms.n, 0) AS n_parcelles,
    coalesce(land.n, 0) AS n_polygones,
    farm_ha, cover_ha,
    farm_ha / nullif(cover_ha, 0) AS farm_share
FROM farms
FULL JOIN land USING (commune)
WHERE commune IS NOT NULL
