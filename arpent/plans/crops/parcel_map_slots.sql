-- The colour slot of each mapped parcel.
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
last_entries AS (
    SELECT * FROM crop_dictionary QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY code_culture)
)
SELECT p.parcel_id, p.code_cultu, d.nom_chapitre, if(d.sheet_row IS NULL, 0, least(c.pos, 8))::INTEGER AS slot
FROM parcels p
LEFT JOIN last_entries d ON p.code_cultu = d.code_culture
LEFT JOIN chapters c ON d.nom_chapitre = c.nom_chapitre
WHERE p.geom IS NOT NULL
