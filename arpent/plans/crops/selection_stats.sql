-- The mapped parcels and hectares behind each entry of the crop picker.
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
),
entries AS (
    SELECT
        min(pos) AS pos,
        if(is_major, nom_culture, 'Autres cultures (< 1 % chacune)') AS choice,
        NOT is_major AS is_other
    FROM names
    GROUP BY ALL
),
totals AS (
    SELECT if(is_major, pos, 0) AS major_pos, count(*) AS n, sum(round(area / 10000 * 1000) / 1000) AS s
    FROM features
    LEFT JOIN names USING (nom_culture)
    GROUP BY ALL
)
SELECT
    pos, choice, is_other,
    coalesce(n, 0) AS n,
    coalesce(s, 0) AS surface,
    coalesce(s / (SELECT nullif(sum(s), 0) FROM totals), 0) AS part
FROM entries
LEFT JOIN totals ON major_pos = if(is_other, 0, pos)
