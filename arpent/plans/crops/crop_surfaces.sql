-- Crops ranked by area, with their shares of the area and of the parcels.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.code_cultu IS NOT NULL
)
SELECT
    code_cultu, nom_culture, nom_chapitre,
    count(*) AS n,
    sum(area) / 10000 AS surface_ha,
    coalesce(sum(area) / nullif(sum(sum(area)) OVER (), 0), 0) AS part,
    count(*) / sum(count(*)) OVER () AS part_n,
    row_number() OVER (ORDER BY sum(area::DECIMAL(38, 8)) DESC, code_cultu, nom_culture, nom_chapitre) AS pos
FROM pairs
GROUP BY code_cultu, nom_culture, nom_chapitre
