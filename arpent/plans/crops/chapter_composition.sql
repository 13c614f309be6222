-- The seven largest crop families and the rest.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
),
chapters AS (
    SELECT
        nom_chapitre,
        count(*) AS n,
        coalesce(sum(area), 0) / 10000 AS surface_ha,
        row_number() OVER (ORDER BY coalesce(sum(area::DECIMAL(38, 8)), 0) DESC, nom_chapitre) AS pos
    FROM pairs
    GROUP BY nom_chapitre
),
shown AS (
    SELECT pos, nom_chapitre AS chapitre, n, surface_ha FROM chapters WHERE pos <= 7
    UNION ALL
    SELECT least(count(*), 7) + 1, 'Autres', sum(n) FILTER (pos > 7), sum(surface_ha) FILTER (pos > 7) FROM chapters
)
SELECT
    pos, chapitre,
    CASE
        WHEN chapitre = 'Herbages semés, regains et mélanges de courte durée' THEN 'Herbages semés'
        WHEN length(chapitre) > 32 THEN left(chapitre, 30) || '…'
        ELSE chapitre
    END AS short_label,
    coalesce(n, 0)::BIGINT AS n_parcelles,
    coalesce(surface_ha, 0) AS surface_ha
FROM shown
