-- Parcel count, hectares and area share for every labelled crop code.
WITH pairs AS (
    SELECT
        p.*,
        coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
        coalesce(d.num_chapitre, '0') AS num_chapitre,
        coalesce(d.categorie_surf_agricole, 'NC') AS categorie_surf_agricole,
        coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre
    FROM parcels p
    LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
)
SELECT
    code_cultu, nom_culture, num_chapitre, nom_chapitre, categorie_surf_agricole,
    count(*) AS n_parcelles,
    sum(area) / 10000 AS surface_ha,
    sum(area) / nullif(sum(sum(area)) OVER (), 0) AS part_surface,
    row_number() OVER (
        ORDER BY
            sum(area::DECIMAL(38, 8)) DESC, code_cultu, nom_culture, num_chapitre, nom_chapitre, categorie_surf_agricole
    ) AS pos
FROM pairs
GROUP BY code_cultu, nom_culture, num_chapitre, nom_chapitre, categorie_surf_agricole
