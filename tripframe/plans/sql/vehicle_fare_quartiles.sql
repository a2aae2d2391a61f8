-- Fare count, mean and exact quartiles per vehicle type over successful trips.
SELECT vehicle_type,
       count(*) AS rides,
       count(booking_value) AS fares,
       avg(CAST(booking_value AS DOUBLE)) AS mean_fare,
       quantile_cont(CAST(booking_value AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(booking_value AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(booking_value AS DOUBLE), 0.75) AS q3
FROM road_trips
WHERE booking_status = 'Success'
GROUP BY vehicle_type
