-- Exact interpolated quartiles of the raw measures over successful raw rides.
WITH n AS (
  SELECT CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(booking_value) AS DOUBLE) END AS booking_value,
         CASE WHEN regexp_full_match(trim(ride_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ride_distance) AS DOUBLE) END AS ride_distance,
         CASE WHEN regexp_full_match(trim(v_tat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(v_tat) AS DOUBLE) END AS v_tat,
         CASE WHEN regexp_full_match(trim(c_tat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(c_tat) AS DOUBLE) END AS c_tat,
         CASE WHEN regexp_full_match(trim(driver_ratings), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(driver_ratings) AS DOUBLE) END AS driver_ratings,
         CASE WHEN regexp_full_match(trim(customer_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(customer_rating) AS DOUBLE) END AS customer_rating
  FROM raw_bookings WHERE booking_status = 'Success'
)
SELECT 'booking_value' AS column_name, quantile_cont(booking_value, 0.25) AS q1, quantile_cont(booking_value, 0.5) AS median, quantile_cont(booking_value, 0.75) AS q3 FROM n
UNION ALL
SELECT 'ride_distance' AS column_name, quantile_cont(ride_distance, 0.25) AS q1, quantile_cont(ride_distance, 0.5) AS median, quantile_cont(ride_distance, 0.75) AS q3 FROM n
UNION ALL
SELECT 'v_tat' AS column_name, quantile_cont(v_tat, 0.25) AS q1, quantile_cont(v_tat, 0.5) AS median, quantile_cont(v_tat, 0.75) AS q3 FROM n
UNION ALL
SELECT 'c_tat' AS column_name, quantile_cont(c_tat, 0.25) AS q1, quantile_cont(c_tat, 0.5) AS median, quantile_cont(c_tat, 0.75) AS q3 FROM n
UNION ALL
SELECT 'driver_ratings' AS column_name, quantile_cont(driver_ratings, 0.25) AS q1, quantile_cont(driver_ratings, 0.5) AS median, quantile_cont(driver_ratings, 0.75) AS q3 FROM n
UNION ALL
SELECT 'customer_rating' AS column_name, quantile_cont(customer_rating, 0.25) AS q1, quantile_cont(customer_rating, 0.5) AS median, quantile_cont(customer_rating, 0.75) AS q3 FROM n
