-- Whether each mapped parcel has the largest crop, and whether it has a minor one.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.code_cultu IS NOT NULL
),
names AS (
    SELECT
        nom_culture,
        coalesce(sum(area) / nullif(sum(sum(area)) OVER (), 0) >= 0.01, false) AS is_major,
        row_number() OVER (ORDER BY sum(area::DECIMAL(38, 8)) DESC, nom_culture) AS pos
    FROM pairs
    GROUP BY nom_culture
),
last_entries AS (
    SELECT * FROM crop_dictionary QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY code_culture)
),
features AS (
    SELECT p.parcel_id, p.area, coalesce(d.nom_culture, p.code_cultu) AS nom_culture
    FROM parcels p
    LEFT JOIN last_entries d ON p.code_cultu = d.code_culture
    WHERE p.geom IS NOT NULL
)
SELECT parcel_id, nom_culture, (pos = 1) IS TRUE AS is_picked, is_major IS NOT TRUE AS is_minor
FROM features
LEFT JOIN names USING (nom_culture)
