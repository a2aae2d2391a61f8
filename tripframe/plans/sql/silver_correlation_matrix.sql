-- Pearson correlation of every ordered pair of the typed measures over successful trips.
WITH n AS (
  SELECT CAST(booking_value AS DOUBLE) AS booking_value,
         CAST(ride_distance AS DOUBLE) AS ride_distance,
         CAST(driver_time_accept AS DOUBLE) AS driver_time_accept,
         CAST(passenger_time_boarding AS DOUBLE) AS passenger_time_boarding,
         CAST(driver_ratings AS DOUBLE) AS driver_ratings,
         CAST(customer_rating AS DOUBLE) AS customer_rating
  FROM road_trips WHERE booking_status = 'Success'
)
SELECT 'booking_value' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, booking_value) > 0 AND regr_syy(booking_value, booking_value) > 0 THEN regr_sxy(booking_value, booking_value) / sqrt(regr_sxx(booking_value, booking_value) * regr_syy(booking_value, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, booking_value) > 0 AND regr_syy(ride_distance, booking_value) > 0 THEN regr_sxy(ride_distance, booking_value) / sqrt(regr_sxx(ride_distance, booking_value) * regr_syy(ride_distance, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'driver_time_accept' AS column_y, CASE WHEN regr_sxx(driver_time_accept, booking_value) > 0 AND regr_syy(driver_time_accept, booking_value) > 0 THEN regr_sxy(driver_time_accept, booking_value) / sqrt(regr_sxx(driver_time_accept, booking_value) * regr_syy(driver_time_accept, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'passenger_time_boarding' AS column_y, CASE WHEN regr_sxx(passenger_time_boarding, booking_value) > 0 AND regr_syy(passenger_time_boarding, booking_value) > 0 THEN regr_sxy(passenger_time_boarding, booking_value) / sqrt(regr_sxx(passenger_time_boarding, booking_value) * regr_syy(passenger_time_boarding, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, booking_value) > 0 AND regr_syy(driver_ratings, booking_value) > 0 THEN regr_sxy(driver_ratings, booking_value) / sqrt(regr_sxx(driver_ratings, booking_value) * regr_syy(driver_ratings, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'booking_value' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, booking_value) > 0 AND regr_syy(customer_rating, booking_value) > 0 THEN regr_sxy(customer_rating, booking_value) / sqrt(regr_sxx(customer_rating, booking_value) * regr_syy(customer_rating, booking_value)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, ride_distance) > 0 AND regr_syy(booking_value, ride_distance) > 0 THEN regr_sxy(booking_value, ride_distance) / sqrt(regr_sxx(booking_value, ride_distance) * regr_syy(booking_value, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, ride_distance) > 0 AND regr_syy(ride_distance, ride_distance) > 0 THEN regr_sxy(ride_distance, ride_distance) / sqrt(regr_sxx(ride_distance, ride_distance) * regr_syy(ride_distance, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'driver_time_accept' AS column_y, CASE WHEN regr_sxx(driver_time_accept, ride_distance) > 0 AND regr_syy(driver_time_accept, ride_distance) > 0 THEN regr_sxy(driver_time_accept, ride_distance) / sqrt(regr_sxx(driver_time_accept, ride_distance) * regr_syy(driver_time_accept, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'passenger_time_boarding' AS column_y, CASE WHEN regr_sxx(passenger_time_boarding, ride_distance) > 0 AND regr_syy(passenger_time_boarding, ride_distance) > 0 THEN regr_sxy(passenger_time_boarding, ride_distance) / sqrt(regr_sxx(passenger_time_boarding, ride_distance) * regr_syy(passenger_time_boarding, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, ride_distance) > 0 AND regr_syy(driver_ratings, ride_distance) > 0 THEN regr_sxy(driver_ratings, ride_distance) / sqrt(regr_sxx(driver_ratings, ride_distance) * regr_syy(driver_ratings, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'ride_distance' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, ride_distance) > 0 AND regr_syy(customer_rating, ride_distance) > 0 THEN regr_sxy(customer_rating, ride_distance) / sqrt(regr_sxx(customer_rating, ride_distance) * regr_syy(customer_rating, ride_distance)) END AS correlation FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, driver_time_accept) > 0 AND regr_syy(booking_value, driver_time_accept) > 0 THEN regr_sxy(booking_value, driver_time_accept) / sqrt(regr_sxx(booking_value, driver_time_accept) * regr_syy(booking_value, driver_time_accept)) END AS correlation FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, driver_time_accept) > 0 AND regr_syy(ride_distance, driver_time_accept) > 0 THEN regr_sxy(ride_distance, driver_time_accept) / sqrt(regr_sxx(ride_distance, driver_time_accept) * regr_syy(ride_distance, driver_time_accept)) END AS correlation FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_x, 'driver_time_accept' AS column_y, CASE WHEN regr_sxx(driver_time_accept, driver_time_accept) > 0 AND regr_syy(driver_time_accept, driver_time_accept) > 0 THEN regr_sxy(driver_time_accept, driver_time_accept) / sqrt(regr_sxx(driver_time_accept, driver_time_accept) * regr_syy(driver_time_accept, driver_time_accept)) END AS correlation FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_x, 'passenger_time_boarding' AS column_y, CASE WHEN regr_sxx(passenger_time_boarding, driver_time_accept) > 0 AND regr_syy(passenger_time_boarding, driver_time_accept) > 0 THEN regr_sxy(passenger_time_boarding, driver_time_accept) / sqrt(regr_sxx(passenger_time_boarding, driver_time_accept) * regr_syy(passenger_time_boarding, driver_time_accept)) END AS correlation FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, driver_time_accept) > 0 AND regr_syy(driver_ratings, driver_time_accept) > 0 THEN regr_sxy(driver_ratings, driver_time_accept) / sqrt(regr_sxx(driver_ratings, driver_time_accept) * regr_syy(driver_ratings, driver_time_accept)) END AS correlation FROM n
UNION ALL
SELECT 'driver_time_accept' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, driver_time_accept) > 0 AND regr_syy(customer_rating, driver_time_accept) > 0 THEN regr_sxy(customer_rating, driver_time_accept) / sqrt(regr_sxx(customer_rating, driver_time_accept) * regr_syy(customer_rating, driver_time_accept)) END AS correlation FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, passenger_time_boarding) > 0 AND regr_syy(booking_value, passenger_time_boarding) > 0 THEN regr_sxy(booking_value, passenger_time_boarding) / sqrt(regr_sxx(booking_value, passenger_time_boarding) * regr_syy(booking_value, passenger_time_boarding)) END AS correlation FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, passenger_time_boarding) > 0 AND regr_syy(ride_distance, passenger_time_boarding) > 0 THEN regr_sxy(ride_distance, passenger_time_boarding) / sqrt(regr_sxx(ride_distance, passenger_time_boarding) * regr_syy(ride_distance, passenger_time_boarding)) END AS correlation FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_x, 'driver_time_accept' AS column_y, CASE WHEN regr_sxx(driver_time_accept, passenger_time_boarding) > 0 AND regr_syy(driver_time_accept, passenger_time_boarding) > 0 THEN regr_sxy(driver_time_accept, passenger_time_boarding) / sqrt(regr_sxx(driver_time_accept, passenger_time_boarding) * regr_syy(driver_time_accept, passenger_time_boarding)) END AS correlation FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_x, 'passenger_time_boarding' AS column_y, CASE WHEN regr_sxx(passenger_time_boarding, passenger_time_boarding) > 0 AND regr_syy(passenger_time_boarding, passenger_time_boarding) > 0 THEN regr_sxy(passenger_time_boarding, passenger_time_boarding) / sqrt(regr_sxx(passenger_time_boarding, passenger_time_boarding) * regr_syy(passenger_time_boarding, passenger_time_boarding)) END AS correlation FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, passenger_time_boarding) > 0 AND regr_syy(driver_ratings, passenger_time_boarding) > 0 THEN regr_sxy(driver_ratings, passenger_time_boarding) / sqrt(regr_sxx(driver_ratings, passenger_time_boarding) * regr_syy(driver_ratings, passenger_time_boarding)) END AS correlation FROM n
UNION ALL
SELECT 'passenger_time_boarding' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, passenger_time_boarding) > 0 AND regr_syy(customer_rating, passenger_time_boarding) > 0 THEN regr_sxy(customer_rating, passenger_time_boarding) / sqrt(regr_sxx(customer_rating, passenger_time_boarding) * regr_syy(customer_rating, passenger_time_boarding)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, driver_ratings) > 0 AND regr_syy(booking_value, driver_ratings) > 0 THEN regr_sxy(booking_value, driver_ratings) / sqrt(regr_sxx(booking_value, driver_ratings) * regr_syy(booking_value, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, driver_ratings) > 0 AND regr_syy(ride_distance, driver_ratings) > 0 THEN regr_sxy(ride_distance, driver_ratings) / sqrt(regr_sxx(ride_distance, driver_ratings) * regr_syy(ride_distance, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'driver_time_accept' AS column_y, CASE WHEN regr_sxx(driver_time_accept, driver_ratings) > 0 AND regr_syy(driver_time_accept, driver_ratings) > 0 THEN regr_sxy(driver_time_accept, driver_ratings) / sqrt(regr_sxx(driver_time_accept, driver_ratings) * regr_syy(driver_time_accept, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'passenger_time_boarding' AS column_y, CASE WHEN regr_sxx(passenger_time_boarding, driver_ratings) > 0 AND regr_syy(passenger_time_boarding, driver_ratings) > 0 THEN regr_sxy(passenger_time_boarding, driver_ratings) / sqrt(regr_sxx(passenger_time_boarding, driver_ratings) * regr_syy(passenger_time_boarding, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, driver_ratings) > 0 AND regr_syy(driver_ratings, driver_ratings) > 0 THEN regr_sxy(driver_ratings, driver_ratings) / sqrt(regr_sxx(driver_ratings, driver_ratings) * regr_syy(driver_ratings, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'driver_ratings' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, driver_ratings) > 0 AND regr_syy(customer_rating, driver_ratings) > 0 THEN regr_sxy(customer_rating, driver_ratings) / sqrt(regr_sxx(customer_rating, driver_ratings) * regr_syy(customer_rating, driver_ratings)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'booking_value' AS column_y, CASE WHEN regr_sxx(booking_value, customer_rating) > 0 AND regr_syy(booking_value, customer_rating) > 0 THEN regr_sxy(booking_value, customer_rating) / sqrt(regr_sxx(booking_value, customer_rating) * regr_syy(booking_value, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'ride_distance' AS column_y, CASE WHEN regr_sxx(ride_distance, customer_rating) > 0 AND regr_syy(ride_distance, customer_rating) > 0 THEN regr_sxy(ride_distance, customer_rating) / sqrt(regr_sxx(ride_distance, customer_rating) * regr_syy(ride_distance, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'driver_time_accept' AS column_y, CASE WHEN regr_sxx(driver_time_accept, customer_rating) > 0 AND regr_syy(driver_time_accept, customer_rating) > 0 THEN regr_sxy(driver_time_accept, customer_rating) / sqrt(regr_sxx(driver_time_accept, customer_rating) * regr_syy(driver_time_accept, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'passenger_time_boarding' AS column_y, CASE WHEN regr_sxx(passenger_time_boarding, customer_rating) > 0 AND regr_syy(passenger_time_boarding, customer_rating) > 0 THEN regr_sxy(passenger_time_boarding, customer_rating) / sqrt(regr_sxx(passenger_time_boarding, customer_rating) * regr_syy(passenger_time_boarding, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'driver_ratings' AS column_y, CASE WHEN regr_sxx(driver_ratings, customer_rating) > 0 AND regr_syy(driver_ratings, customer_rating) > 0 THEN regr_sxy(driver_ratings, customer_rating) / sqrt(regr_sxx(driver_ratings, customer_rating) * regr_syy(driver_ratings, customer_rating)) END AS correlation FROM n
UNION ALL
SELECT 'customer_rating' AS column_x, 'customer_rating' AS column_y, CASE WHEN regr_sxx(customer_rating, customer_rating) > 0 AND regr_syy(customer_rating, customer_rating) > 0 THEN regr_sxy(customer_rating, customer_rating) / sqrt(regr_sxx(customer_rating, customer_rating) * regr_syy(customer_rating, customer_rating)) END AS correlation FROM n
