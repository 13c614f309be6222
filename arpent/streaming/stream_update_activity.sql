-- Corrections per UTC day and commune, without repeats and late arrivals.
SELECT
    make_timestamp(epoch_us(changed_at))::DATE AS change_day,
    nom_officiel AS commune,
    count(*) AS n_updates,
    count(*) FILTER (is_delete) AS n_deletes,
    count(DISTINCT parcel_id) AS n_parcels,
    coalesce(sum(area) FILTER (NOT is_delete), 0) / 10000 AS declared_ha
FROM (SELECT DISTINCT ON (update_id) * FROM parcel_updates)
WHERE epoch_us(received_at) - epoch_us(changed_at) <= 168 * 3600000000
GROUP BY ALL
