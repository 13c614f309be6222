-- Crops ranked by number of parcels.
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
    count(*) / sum(count(*)) OVER () AS part,
    row_number() OVER (ORDER BY count(*) DESC, code_cultu, nom_culture, nom_chapitre) AS pos
FROM pairs
GROUP BY code_cultu, nom_culture, nom_chapitre
