-- Each commune's land-cover profile and position.
WITH dominant AS (
    SELECT nom_officiel AS commune, regexp_extract(cs24, '^CS[0-9]+') AS cs_top_dominant
    FROM land_cover
    GROUP BY commune, cs_top_dominant
    QUALIFY row_number() OVER (PARTITION BY commune ORDER BY sum(area) DESC, cs_top_dominant) = 1
),
zones AS (
    SELECT
        nom_officiel AS commune,
        count(*) AS n_polygones,
        sum(area) / 10000 AS surface_ha,
        count(DISTINCT cs24) AS n_codes,
        (avg(bbox.xmin::DOUBLE) + avg(bbox.xmax::DOUBLE)) / 2 AS x,
        (avg(bbox.ymin::DOUBLE) + avg(bbox.ymax::DOUBLE)) / 2 AS y
    FROM land_cover
    GROUP BY ALL
),
located AS (
    -- Inverse Lambert-93; chi is the conformal latitude.
    SELECT
        *,
        3 + degrees(atan2(x - 700000, 12655612.049876 - y) / 0.7256077650532701) AS lon,
        sqrt((x - 700000) ^ 2 + (12655612.049876 - y) ^ 2) AS radius,
        pi() / 2 - 2 * atan((radius / 11754255.426096) ^ (1 / 0.7256077650532701)) AS chi,
        degrees(
            chi + 3.3565514853511e-3 * sin(2 * chi) + 6.571872775294e-6 * sin(4 * chi)
            + 1.7645643647e-8 * sin(6 * chi) + 5.3284785e-11 * sin(8 * chi)
        ) AS lat
    FROM zones
)
SELECT
    commune,
    trim(regexp_replace(lower(strip_accents(commune)), '[^a-z0-9]+', '-', 'g'), '-') AS slug,
    n_polygones, surface_ha, n_codes, cs_top_dominant, lon, lat
FROM located
JOIN dominant USING (commune)
