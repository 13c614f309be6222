-- Crop statistics after all corrections.
WITH winners AS (
    SELECT *
    FROM parcel_updates
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY changed_at DESC, update_id DESC) = 1
),
corrected AS (
    SELECT * FROM parcels ANTI JOIN winners USING (parcel_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT is_delete
),
last_entries AS (
    SELECT * FROM crop_dictionary QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY code_culture)
)
SELECT
    code_cultu,
    coalesce(d.nom_culture, code_cultu) AS nom_culture,
    coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre,
    count(*) AS n_parcelles,
    coalesce(sum(area), 0) / 10000 AS surface_ha,
    surface_ha / nullif(sum(surface_ha) OVER (), 0) AS part_surface
FROM corrected
LEFT JOIN last_entries d ON code_cultu = code_culture
GROUP BY code_cultu, d.nom_culture, d.nom_chapitre
