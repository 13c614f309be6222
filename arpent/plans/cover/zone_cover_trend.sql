-- Each commune's hectares per cover group in every mapped year.
WITH states (commune, survey_year, code, area) AS (
    SELECT nom_officiel, unnest([2005, 2015, 2021, 2024]), unnest([cs05, cs15, cs21, cs24]), area
    FROM land_cover
    WHERE nom_officiel IS NOT NULL
),
padded AS (
    SELECT * FROM states
    UNION ALL
    SELECT DISTINCT commune, unnest([2005, 2015, 2021, 2024]), code, 0 FROM states
)
SELECT
    commune,
    regexp_extract(code, '^CS[0-9]+') AS cs_top,
    survey_year,
    sum(area) / 10000 AS surface_ha,
    surface_ha - lag(surface_ha) OVER (PARTITION BY commune, cs_top ORDER BY survey_year) AS change_ha
FROM padded
GROUP BY commune, cs_top, survey_year
