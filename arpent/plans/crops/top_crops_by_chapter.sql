-- The twelve largest crops of every family.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.num_chapitre, '0') AS num_chapitre,
        coalesce(d.categorie_surf_agricole, 'NC') AS categorie_surf_agricole,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
),
crops AS (
    SELECT
        nom_chapitre, code_cultu, nom_culture, num_chapitre, categorie_surf_agricole,
        count(*) AS n_parcelles,
        coalesce(sum(area::DECIMAL(38, 8)), 0) AS area
    FROM pairs
    GROUP BY ALL
),
chapters AS (
    SELECT nom_chapitre, row_number() OVER (ORDER BY sum(area) DESC, nom_chapitre) AS chapter_pos
    FROM crops
    GROUP BY nom_chapitre
)
SELECT
    nom_chapitre,
    row_number() OVER (
        PARTITION BY nom_chapitre ORDER BY area DESC, code_cultu, nom_culture, num_chapitre, categorie_surf_agricole
    ) AS pos,
    chapter_pos, code_cultu, nom_culture, n_parcelles,
    area::DOUBLE / 10000 AS surface_ha
FROM crops
JOIN chapters USING (nom_chapitre)
QUALIFY pos <= 12
