-- The crops that each of the default search texts finds.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
    WHERE p.code_cultu IS NOT NULL
),
crops AS (
    SELECT code_cultu, nom_culture, nom_chapitre, count(*) AS n, count(*) / sum(count(*)) OVER () AS part
    FROM pairs
    GROUP BY code_cultu, nom_culture, nom_chapitre
),
searches AS (
    SELECT unnest([' D''ÉTÉ ', 'd''ete', 'hiver grains', '']) AS search_text, * FROM crops
)
SELECT *
FROM searches
WHERE contains(lower(nom_culture || ' ' || nom_chapitre || ' ' || code_cultu), lower(trim(search_text)))
