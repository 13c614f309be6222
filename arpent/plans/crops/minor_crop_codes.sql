-- The codes of the mapped parcels whose crop has less than 1 % of the area.
WITH major AS (
    SELECT coalesce(d.nom_culture, p.code_cultu) AS nom_culture
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.code_cultu IS NOT NULL
    GROUP BY 1
    QUALIFY sum(area) / nullif(sum(sum(area)) OVER (), 0) >= 0.01
),
last_entries AS (
    SELECT * FROM crop_dictionary QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY code_culture)
),
codes AS (
    SELECT
        p.code_cultu,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        count(*) AS n,
        sum(area) / 10000 AS surface_ha
    FROM parcels p
    LEFT JOIN last_entries d ON p.code_cultu = d.code_culture
    WHERE p.geom IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM codes ANTI JOIN major USING (nom_culture)
