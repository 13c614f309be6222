-- The parcels after all corrections.
WITH winners AS (
    SELECT *
    FROM parcel_updates
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY changed_at DESC, update_id DESC) = 1
),
corrected AS (
    SELECT * FROM parcels ANTI JOIN winners USING (parcel_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT is_delete
)
SELECT parcel_id, update_id, code_cultu, culture_d1, culture_d2, nom_officiel, code_insee_du_departement, area, geom
FROM corrected
