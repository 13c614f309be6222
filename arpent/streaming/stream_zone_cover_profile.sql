-- Commune land-cover profiles after all deliveries.
WITH dominant AS (
    SELECT nom_officiel AS commune, regexp_extract(cs24, '^CS[0-9]+') AS cs_top_dominant
    FROM land_cover
    GROUP BY commune, cs_top_dominant
    QUALIFY row_number() OVER (PARTITION BY commune ORDER BY sum(area) DESC, cs_top_dominant) = 1
)
SELECT
    commune,
    count(*) AS n_polygones,
    sum(area) / 10000 AS surface_ha,
    count(DISTINCT cs24) AS n_codes,
    cs_top_dominant
FROM land_cover
JOIN dominant ON nom_officiel = commune
GROUP BY ALL
