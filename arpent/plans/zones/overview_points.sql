-- The dots of both overview maps.
WITH both_layers (layer, commune, departement, code, area, bbox) AS (
    SELECT 'parcels', nom_officiel, code_insee_du_departement, code_cultu, area, bbox
    FROM parcels
    LEFT JOIN crop_dictionary ON code_cultu = code_culture
    UNION ALL
    SELECT 'land_cover', nom_officiel, NULL, cs24, area, bbox FROM land_cover
),
zones AS (
    SELECT
        layer, commune, departement,
        sum(area) / 10000 AS surface_ha,
        count(DISTINCT code) AS n_classes,
        (avg(bbox.xmin::DOUBLE) + avg(bbox.xmax::DOUBLE)) / 2 AS x,
        (avg(bbox.ymin::DOUBLE) + avg(bbox.ymax::DOUBLE)) / 2 AS y
    FROM both_layers
    WHERE commune IS NOT NULL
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
    layer, commune, departement, surface_ha, n_classes, lon, lat,
    lon * cos(radians(avg(lat) OVER same_layer)) AS x,
    avg(lon) OVER same_layer AS centre_lon,
    avg(lat) OVER same_layer AS centre_lat
FROM located
WINDOW same_layer AS (PARTITION BY layer)
