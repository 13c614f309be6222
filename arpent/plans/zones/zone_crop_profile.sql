-- Each commune's farming profile and position.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.nom_officiel IS NOT NULL
),
dominant AS (
    SELECT nom_officiel AS commune, nom_chapitre AS chapitre_dominant
    FROM pairs
    GROUP BY nom_officiel, nom_chapitre
    QUALIFY row_number() OVER (PARTITION BY nom_officiel ORDER BY sum(area::DECIMAL(38, 8)) DESC, nom_chapitre) = 1
),
zones AS (
    SELECT
        nom_officiel AS commune,
        code_insee_du_departement AS departement,
        count(*) AS n_parcelles,
        sum(area) / 10000 AS surface_ha,
        count(DISTINCT code_cultu) AS n_cultures,
        (avg(bbox.xmin::DOUBLE) + avg(bbox.xmax::DOUBLE)) / 2 AS x,
        (avg(bbox.ymin::DOUBLE) + avg(bbox.ymax::DOUBLE)) / 2 AS y
    FROM pairs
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
    departement, n_parcelles, surface_ha, n_cultures, chapitre_dominant, lon, lat
FROM located
JOIN dominant USING (commune)
