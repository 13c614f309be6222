-- The twelve largest crops of every commune.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.nom_officiel IS NOT NULL
)
SELECT
    nom_officiel AS commune,
    row_number() OVER (
        PARTITION BY nom_officiel ORDER BY sum(area::DECIMAL(38, 8)) DESC, nom_culture, nom_chapitre
    ) AS pos,
    nom_culture, nom_chapitre,
    if(length(nom_culture) > 42, left(nom_culture, 41) || '…', coalesce(nom_culture, '')) AS axis_label,
    count(*) AS n,
    sum(area) / 10000 AS surface_ha
FROM pairs
GROUP BY nom_officiel, nom_culture, nom_chapitre
QUALIFY pos <= 12
