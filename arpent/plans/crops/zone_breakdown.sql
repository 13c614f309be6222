-- The crops of the default commune ranked by area.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.nom_officiel = 'Quervalle-l''Étang'
)
SELECT
    nom_culture, nom_chapitre,
    count(*) AS n,
    sum(area) / 10000 AS surface_ha,
    row_number() OVER (ORDER BY sum(area::DECIMAL(38, 8)) DESC, nom_culture, nom_chapitre) AS pos
FROM pairs
GROUP BY nom_culture, nom_chapitre
