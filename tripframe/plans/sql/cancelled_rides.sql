-- Trips with a cancellation reason from the rider, the driver or both.
SELECT *,
       CASE WHEN canceled_by_customer IS NOT NULL AND canceled_by_driver IS NOT NULL THEN 'both'
            WHEN canceled_by_customer IS NOT NULL THEN 'customer' ELSE 'driver' END AS cancelled_by
FROM road_trips
WHERE canceled_by_customer IS NOT NULL OR canceled_by_driver IS NOT NULL
