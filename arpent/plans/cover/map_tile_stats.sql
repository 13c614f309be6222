-- A cover profile for every web-map tile at zooms 9 to 15.
WITH midpoints AS (
    SELECT
        cs24,
        coalesce(area, 0) AS area,
        unnest(range(9, 16))::INTEGER AS zoom,
        (bbox.xmin::DOUBLE + bbox.xmax::DOUBLE) / 2 AS x,
        (bbox.ymin::DOUBLE + bbox.ymax::DOUBLE) / 2 AS y
    FROM land_cover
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
    FROM midpoints
),
cover_groups AS (
    SELECT
        zoom,
        floor(2 ^ zoom * (lon + 180) / 360)::INTEGER AS tile_x,
        floor(2 ^ zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INTEGER AS tile_y,
        regexp_extract(cs24, '^CS[0-9]+') AS cs_top,
        count(*) AS n,
        sum(area) AS area,
        count(DISTINCT cs24) AS n_codes
    FROM located
    WHERE lon IS NOT NULL
    GROUP BY ALL
)
SELECT
    zoom, tile_x, tile_y,
    sum(n)::BIGINT AS n_polygones,
    sum(area) / 10000 AS surface_ha,
    sum(n_codes)::BIGINT AS n_codes,
    first(cs_top ORDER BY area DESC, cs_top) AS cs_top_dominant
FROM cover_groups
GROUP BY ALL
