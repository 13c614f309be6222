-- Every parcel with the labels of each dictionary entry of its code.
SELECT
    p.parcel_id, d.sheet_row, p.code_cultu, p.nom_officiel,
    coalesce(d.nom_culture, p.code_cultu) AS nom_culture,
    coalesce(d.num_chapitre, '0') AS num_chapitre,
    coalesce(d.nom_chapitre, 'Non classé') AS nom_chapitre,
    coalesce(d.categorie_surf_agricole, 'NC') AS categorie_surf_agricole,
    d.categorie_ecoregime,
    p.area / 10000 AS surface_ha
FROM parcels p
LEFT JOIN crop_dictionary d ON p.code_cultu = d.code_culture
