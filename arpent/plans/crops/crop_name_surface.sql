-- Crop names ranked by area, those with at least 1 % of it marked.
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
    nom_culture,
    sum(area) / 10000 AS surface_ha,
    coalesce(sum(area) / nullif(sum(sum(area)) OVER (), 0) >= 0.01, false) AS is_major,
    row_number() OVER (ORDER BY sum(area::DECIMAL(38, 8)) DESC, nom_culture) AS pos
FROM pairs
GROUP BY nom_culture
