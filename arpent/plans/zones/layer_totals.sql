-- The headline figures of both dashboards.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.num_chapitre, '0') AS num_chapitre,
        coalesce(d.categorie_surf_agricole, 'NC') AS categorie_surf_agricole,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
)
SELECT
    'parcels' AS layer,
    count(*) AS n_rows,
    coalesce(sum(area), 0) / 10000 AS surface_ha,
    count(DISTINCT (nom_officiel, code_insee_du_departement)) FILTER (nom_officiel IS NOT NULL) AS n_communes,
    count(DISTINCT (code_cultu, nom_culture, num_chapitre, nom_chapitre, categorie_surf_agricole)) AS n_classes
FROM pairs
UNION ALL
SELECT 'land_cover', count(*), coalesce(sum(area), 0) / 10000, count(DISTINCT nom_officiel), count(DISTINCT [cs24])
FROM land_cover
