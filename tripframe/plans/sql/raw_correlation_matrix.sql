-- Pearson correlation of every ordered pair of the raw measures over successful raw rides.
WITH n AS (
  SELECT CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(booking_value) AS DOUBLE) END AS booking_value,
         CASE WHEN regexp_full_match(trim(ride_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ride_distance) AS DOUBLE) END AS ride_distance,
         CASE WHEN regexp_full_match(trim(v_tat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(v_tat) AS DOUBLE) END AS v_tat,
         CASE WHEN regexp_full_match(trim(c_tat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(c_tat) AS DOUBLE) END AS c_tat,
         CASE WHEN regexp_full_match(trim(driver_ratings), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(driver_ratings) AS DOUBLE) END AS driver_ratings,
         CASE WHEN regexp_full_match(trim(customer_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(customer_rating) AS DOUBLE) END AS customer_rating
  FROM raw_bookings WHERE booking_status = 'Success'
)
SELECT 'booking_value' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, booking_value) > 0 AND regr_syy(booking_value, booking_value) > 0 THEN regr_sxy(booking_value, booking_value) / sqrt(regr_sxx(booking_value, booking_value) * regr_syy(booking_value, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, booking_value) > 0 AND regr_syy(ride_distance, booking_value) > 0 THEN regr_sxy(ride_distance, booking_value) / sqrt(regr_sxx(ride_distance, booking_value) * regr_syy(ride_distance, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'v_tat' AS column_y, CASE WHEN regr_sxx(v_tat, booking_value) > 0 AND regr_syy(v_tat, booking_value) > 0 THEN regr_sxy(v_tat, booking_value) / sqrt(regr_sxx(v_tat, booking_value) * regr_syy(v_tat, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'c_tat' AS column_y, CASE WHEN regr_sxx(c_tat, booking_value) > 0 AND regr_syy(c_tat, booking_value) > 0 THEN regr_sxy(c_tat, booking_value) / sqrt(regr_sxx(c_tat, booking_value) * regr_syy(c_tat, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, booking_value) > 0 AND regr_syy(driver_ratings, booking_value) > 0 THEN regr_sxy(driver_ratings, booking_value) / sqrt(regr_sxx(driver_ratings, booking_value) * regr_syy(driver_ratings, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, booking_value) > 0 AND regr_syy(customer_rating, booking_value) > 0 THEN regr_sxy(customer_rating, booking_value) / sqrt(regr_sxx(customer_rating, booking_value) * regr_syy(customer_rating, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, ride_distance) > 0 AND regr_syy(booking_value, ride_distance) > 0 THEN regr_sxy(booking_value, ride_distance) / sqrt(regr_sxx(booking_value, ride_distance) * regr_syy(booking_value, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, ride_distance) > 0 AND regr_syy(ride_distance, ride_distance) > 0 THEN regr_sxy(ride_distance, ride_distance) / sqrt(regr_sxx(ride_distance, ride_distance) * regr_syy(ride_distance, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'v_tat' AS column_y, CASE WHEN regr_sxx(v_tat, ride_distance) > 0 AND regr_syy(v_tat, ride_distance) > 0 THEN regr_sxy(v_tat, ride_distance) / sqrt(regr_sxx(v_tat, ride_distance) * regr_syy(v_tat, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'c_tat' AS column_y, CASE WHEN regr_sxx(c_tat, ride_distance) > 0 AND regr_syy(c_tat, ride_distance) > 0 THEN regr_sxy(c_tat, ride_distance) / sqrt(regr_sxx(c_tat, ride_distance) * regr_syy(c_tat, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, ride_distance) > 0 AND regr_syy(driver_ratings, ride_distance) > 0 THEN regr_sxy(driver_ratings, ride_distance) / sqrt(regr_sxx(driver_ratings, ride_distance) * regr_syy(driver_ratings, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, ride_distance) > 0 AND regr_syy(customer_rating, ride_distance) > 0 THEN regr_sxy(customer_rating, ride_distance) / sqrt(regr_sxx(customer_rating, ride_distance) * regr_syy(customer_rating, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'v_tat' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, v_tat) > 0 AND regr_syy(booking_value, v_tat) > 0 THEN regr_sxy(booking_value, v_tat) / sqrt(regr_sxx(booking_value, v_tat) * regr_syy(booking_value, v_tat)) END AS correlation FROM n
UNION ALL
SELECT 'v_tat' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, v_tat) > 0 AND regr_syy(ride_distance, v_tat) > 0 THEN regr_sxy(ride_distance, v_tat) / sqrt(regr_sxx(ride_distance, v_tat) * regr_syy(ride_distance, v_tat)) END AS correlation FROM n
UNION ALL
SELECT 'v_tat' AS column_x, 'v_tat' AS column_y, CASE WHEN regr_sxx(v_tat, v_tat) > 0 AND regr_syy(v_tat, v_tat) > 0 THEN regr_sxy(v_tat, v_tat) / sqrt(regr_sxx(v_tat, v_tat) * regr_syy(v_tat, v_tat)) END AS correlation FROM n
UNION ALL
SELECT 'v_tat' AS column_x, 'c_tat' AS column_y, CASE WHEN regr_sxx(c_tat, v_tat) > 0 AND regr_syy(c_tat, v_tat) > 0 THEN regr_sxy(c_tat, v_tat) / sqrt(regr_sxx(c_tat, v_tat) * regr_syy(c_tat, v_tat)) END AS correlation FROM n
UNION ALL
SELECT 'v_tat' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, v_tat) > 0 AND regr_syy(driver_ratings, v_tat) > 0 THEN regr_sxy(driver_ratings, v_tat) / sqrt(regr_sxx(driver_ratings, v_tat) * regr_syy(driver_ratings, v_tat)) END AS correlation FROM n
UNION ALL
SELECT 'v_tat' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, v_tat) > 0 AND regr_syy(customer_rating, v_tat) > 0 THEN regr_sxy(customer_rating, v_tat) / sqrt(regr_sxx(customer_rating, v_tat) * regr_syy(customer_rating, v_tat)) END AS correlation FROM n
UNION ALL
SELECT 'c_tat' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, c_tat) > 0 AND regr_syy(booking_value, c_tat) > 0 THEN regr_sxy(booking_value, c_tat) / sqrt(regr_sxx(booking_value, c_tat) * regr_syy(booking_value, c_tat)) END AS correlation FROM n
UNION ALL
SELECT 'c_tat' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, c_tat) > 0 AND regr_syy(ride_distance, c_tat) > 0 THEN regr_sxy(ride_distance, c_tat) / sqrt(regr_sxx(ride_distance, c_tat) * regr_syy(ride_distance, c_tat)) END AS correlation FROM n
UNION ALL
SELECT 'c_tat' AS column_x, 'v_tat' AS column_y, CASE WHEN regr_sxx(v_tat, c_tat) > 0 AND regr_syy(v_tat, c_tat) > 0 THEN regr_sxy(v_tat, c_tat) / sqrt(regr_sxx(v_tat, c_tat) * regr_syy(v_tat, c_tat)) END AS correlation FROM n
UNION ALL
SELECT 'c_tat' AS column_x, 'c_tat' AS column_y, CASE WHEN regr_sxx(c_tat, c_tat) > 0 AND regr_syy(c_tat, c_tat) > 0 THEN regr_sxy(c_tat, c_tat) / sqrt(regr_sxx(c_tat, c_tat) * regr_syy(c_tat, c_tat)) END AS correlation FROM n
UNION ALL
SELECT 'c_tat' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, c_tat) > 0 AND regr_syy(driver_ratings, c_tat) > 0 THEN regr_sxy(driver_ratings, c_tat) / sqrt(regr_sxx(driver_ratings, c_tat) * regr_syy(driver_ratings, c_tat)) END AS correlation FROM n
UNION ALL
SELECT 'c_tat' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, c_tat) > 0 AND regr_syy(customer_rating, c_tat) > 0 THEN regr_sxy(customer_rating, c_tat) / sqrt(regr_sxx(customer_rating, c_tat) * regr_syy(customer_rating, c_tat)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, driver_ratings) > 0 AND regr_syy(booking_value, driver_ratings) > 0 THEN regr_sxy(booking_value, driver_ratings) / sqrt(regr_sxx(booking_value, driver_ratings) * regr_syy(booking_value, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, driver_ratings) > 0 AND regr_syy(ride_distance, driver_ratings) > 0 THEN regr_sxy(ride_distance, driver_ratings) / sqrt(regr_sxx(ride_distance, driver_ratings) * regr_syy(ride_distance, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'v_tat' AS column_y, CASE WHEN regr_sxx(v_tat, driver_ratings) > 0 AND regr_syy(v_tat, driver_ratings) > 0 THEN regr_sxy(v_tat, driver_ratings) / sqrt(regr_sxx(v_tat, driver_ratings) * regr_syy(v_tat, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'c_tat' AS column_y, CASE WHEN regr_sxx(c_tat, driver_ratings) > 0 AND regr_syy(c_tat, driver_ratings) > 0 THEN regr_sxy(c_tat, driver_ratings) / sqrt(regr_sxx(c_tat, driver_ratings) * regr_syy(c_tat, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, driver_ratings) > 0 AND regr_syy(driver_ratings, driver_ratings) > 0 THEN regr_sxy(driver_ratings, driver_ratings) / sqrt(regr_sxx(driver_ratings, driver_ratings) * regr_syy(driver_ratings, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, driver_ratings) > 0 AND regr_syy(customer_rating, driver_ratings) > 0 THEN regr_sxy(customer_rating, driver_ratings) / sqrt(regr_sxx(customer_rating, driver_ratings) * regr_syy(customer_rating, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, customer_rating) > 0 AND regr_syy(booking_value, customer_rating) > 0 THEN regr_sxy(booking_value, customer_rating) / sqrt(regr_sxx(booking_value, customer_rating) * regr_syy(booking_value, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, customer_rating) > 0 AND regr_syy(ride_distance, customer_rating) > 0 THEN regr_sxy(ride_distance, customer_rating) / sqrt(regr_sxx(ride_distance, customer_rating) * regr_syy(ride_distance, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'v_tat' AS column_y, CASE WHEN regr_sxx(v_tat, customer_rating) > 0 AND regr_syy(v_tat, customer_rating) > 0 THEN regr_sxy(v_tat, customer_rating) / sqrt(regr_sxx(v_tat, customer_rating) * regr_syy(v_tat, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'c_tat' AS column_y, CASE WHEN regr_sxx(c_tat, customer_rating) > 0 AND regr_syy(c_tat, customer_rating) > 0 THEN regr_sxy(c_tat, customer_rating) / sqrt(regr_sxx(c_tat, customer_rating) * regr_syy(c_tat, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, customer_rating) > 0 AND regr_syy(driver_ratings, customer_rating) > 0 THEN regr_sxy(driver_ratings, customer_rating) / sqrt(regr_sxx(driver_ratings, customer_rating) * regr_syy(driver_ratings, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, customer_rating) > 0 AND regr_syy(customer_rating, customer_rating) > 0 THEN regr_sxy(customer_rating, customer_rating) / sqrt(regr_sxx(customer_rating, customer_rating) * regr_syy(customer_rating, customer_rating)) END AS correlation FROM n
