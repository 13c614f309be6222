-- Parcels per second secondary crop.
SELECT culture_d2, count(*) AS n FROM parcels GROUP BY culture_d2
