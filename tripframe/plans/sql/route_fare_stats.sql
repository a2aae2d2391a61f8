-- Rides, revenue, mean fare and mean distance per successful directed route.
SELECT pickup_location, drop_location,
       count(*) AS rides,
       CAST(coalesce(sum(booking_value), 0) AS DECIMAL(20, 2)) AS revenue,
       avg(CAST(booking_value AS DOUBLE)) AS avg_fare,
       avg(CAST(ride_distance AS DOUBLE)) AS avg_distance
FROM road_trips
WHERE booking_status = 'Success'
GROUP BY pickup_location, drop_location
