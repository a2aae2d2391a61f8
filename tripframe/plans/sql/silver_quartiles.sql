-- Exact interpolated quartiles of the typed measures over successful trips.
WITH n AS (
  SELECT CAST(booking_value AS DOUBLE) AS booking_value,
         CAST(ride_distance AS DOUBLE) AS ride_distance,
         CAST(driver_time_accept AS DOUBLE) AS driver_time_accept,
         CAST(passenger_time_boarding AS DOUBLE) AS passenger_time_boarding,
         CAST(driver_ratings AS DOUBLE) AS driver_ratings,
         CAST(customer_rating AS DOUBLE) AS customer_rating
  FROM road_trips WHERE booking_status = 'Success'
)
SELECT 'booking_value' AS column_name, quantile_cont(booking_value, 0.25) AS q1, quantile_cont(booking_value, 0.5) AS median, quantile_cont(booking_value, 0.75) AS q3 FROM n
UNION ALL
SELECT 'ride_distance' AS column_name, quantile_cont(ride_distance, 0.25) AS q1, quantile_cont(ride_distance, 0.5) AS median, quantile_cont(ride_distance, 0.75) AS q3 FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_name, quantile_cont(driver_time_accept, 0.25) AS q1, quantile_cont(driver_time_accept, 0.5) AS median, quantile_cont(driver_time_accept, 0.75) AS q3 FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_name, quantile_cont(passenger_time_boarding, 0.25) AS q1, quantile_cont(passenger_time_boarding, 0.5) AS median, quantile_cont(passenger_time_boarding, 0.75) AS q3 FROM n
UNION ALL
SELECT 'driver_ratings' AS column_name, quantile_cont(driver_ratings, 0.25) AS q1, quantile_cont(driver_ratings, 0.5) AS median, quantile_cont(driver_ratings, 0.75) AS q3 FROM n
UNION ALL
SELECT 'customer_rating' AS column_name, quantile_cont(customer_rating, 0.25) AS q1, quantile_cont(customer_rating, 0.5) AS median, quantile_cont(customer_rating, 0.75) AS q3 FROM n
