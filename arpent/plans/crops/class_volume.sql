-- First secondary crops ranked by number of parcels.
SELECT
    culture_d1,
    count(*) AS n,
    100 * count(*) / sum(count(*)) OVER () AS proportion,
    row_number() OVER (ORDER BY count(*) DESC, culture_d1) AS pos
FROM parcels
WHERE culture_d1 IS NOT NULL
GROUP BY culture_d1
