-- The middle of each parcel's envelope, in metres and in degrees.
WITH midpoints AS (
    SELECT
        parcel_id,
        (bbox.xmin::DOUBLE + bbox.xmax::DOUBLE) / 2 AS x,
        (bbox.ymin::DOUBLE + bbox.ymax::DOUBLE) / 2 AS y
    FROM parcels
),
located AS (
    -- Inverse Lambert-93; chi is the conformal latitude.
    SELECT
        *,
        3 + degrees(atan2(x - 700000, 12655612.049876 - y) / 0.7256077650532701) AS lon,
        sqrt((x - 700000) ^ 2 + (12655612.049876 - y) ^ 2) AS radius,
        pi() / 2 - 2 * atan((radius / 11754255.426096) ^ (1 / 0.7256077650532701)) AS chi,
        degrees(
            chi + 3.3565514853511e-3 * sin(2 * chi) + 6.571872775294e-6 * sin(4 * chi)
            + 1.7645643647e-8 * sin(6 * chi) + 5.3284785e-11 * sin(8 * chi)
        ) AS lat
    FROM midpoints
)
SELECT parcel_id, x, y, lon, lat FROM located
