-- IQR fences and outliers of the typed measures over successful trips; the share divides by all of them.
WITH n AS (
  SELECT CAST(booking_value AS DOUBLE) AS booking_value,
         CAST(ride_distance AS DOUBLE) AS ride_distance,
         CAST(driver_time_accept AS DOUBLE) AS driver_time_accept,
         CAST(passenger_time_boarding AS DOUBLE) AS passenger_time_boarding,
         CAST(driver_ratings AS DOUBLE) AS driver_ratings,
         CAST(customer_rating AS DOUBLE) AS customer_rating
  FROM road_trips WHERE booking_status = 'Success'
),
q AS (
  SELECT quantile_cont(booking_value, 0.25) AS booking_value_q1, quantile_cont(booking_value, 0.5) AS booking_value_q2, quantile_cont(booking_value, 0.75) AS booking_value_q3,
       quantile_cont(ride_distance, 0.25) AS ride_distance_q1, quantile_cont(ride_distance, 0.5) AS ride_distance_q2, quantile_cont(ride_distance, 0.75) AS ride_distance_q3,
       quantile_cont(driver_time_accept, 0.25) AS driver_time_accept_q1, quantile_cont(driver_time_accept, 0.5) AS driver_time_accept_q2, quantile_cont(driver_time_accept, 0.75) AS driver_time_accept_q3,
       quantile_cont(passenger_time_boarding, 0.25) AS passenger_time_boarding_q1, quantile_cont(passenger_time_boarding, 0.5) AS passenger_time_boarding_q2, quantile_cont(passenger_time_boarding, 0.75) AS passenger_time_boarding_q3,
       quantile_cont(driver_ratings, 0.25) AS driver_ratings_q1, quantile_cont(driver_ratings, 0.5) AS driver_ratings_q2, quantile_cont(driver_ratings, 0.75) AS driver_ratings_q3,
       quantile_cont(customer_rating, 0.25) AS customer_rating_q1, quantile_cont(customer_rating, 0.5) AS customer_rating_q2, quantile_cont(customer_rating, 0.75) AS customer_rating_q3
  FROM n
)
SELECT 'booking_value' AS column_name, any_value(q.booking_value_q1) AS q1, any_value(q.booking_value_q3) AS q3, any_value(q.booking_value_q3 - q.booking_value_q1) AS iqr, any_value((q.booking_value_q1 - 1.5 * (q.booking_value_q3 - q.booking_value_q1))) AS lower_fence, any_value((q.booking_value_q3 + 1.5 * (q.booking_value_q3 - q.booking_value_q1))) AS upper_fence, count(*) FILTER (WHERE n.booking_value < (q.booking_value_q1 - 1.5 * (q.booking_value_q3 - q.booking_value_q1)) OR n.booking_value > (q.booking_value_q3 + 1.5 * (q.booking_value_q3 - q.booking_value_q1))) AS outliers, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.booking_value < (q.booking_value_q1 - 1.5 * (q.booking_value_q3 - q.booking_value_q1)) OR n.booking_value > (q.booking_value_q3 + 1.5 * (q.booking_value_q3 - q.booking_value_q1))) / count(*) * 100 END AS outlier_pct FROM n, q
UNION ALL
SELECT 'ride_distance' AS column_name, any_value(q.ride_distance_q1) AS q1, any_value(q.ride_distance_q3) AS q3, any_value(q.ride_distance_q3 - q.ride_distance_q1) AS iqr, any_value((q.ride_distance_q1 - 1.5 * (q.ride_distance_q3 - q.ride_distance_q1))) AS lower_fence, any_value((q.ride_distance_q3 + 1.5 * (q.ride_distance_q3 - q.ride_distance_q1))) AS upper_fence, count(*) FILTER (WHERE n.ride_distance < (q.ride_distance_q1 - 1.5 * (q.ride_distance_q3 - q.ride_distance_q1)) OR n.ride_distance > (q.ride_distance_q3 + 1.5 * (q.ride_distance_q3 - q.ride_distance_q1))) AS outliers, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.ride_distance < (q.ride_distance_q1 - 1.5 * (q.ride_distance_q3 - q.ride_distance_q1)) OR n.ride_distance > (q.ride_distance_q3 + 1.5 * (q.ride_distance_q3 - q.ride_distance_q1))) / count(*) * 100 END AS outlier_pct FROM n, q
UNION ALL
SELECT 'driver_time_accept' AS column_name, any_value(q.driver_time_accept_q1) AS q1, any_value(q.driver_time_accept_q3) AS q3, any_value(q.driver_time_accept_q3 - q.driver_time_accept_q1) AS iqr, any_value((q.driver_time_accept_q1 - 1.5 * (q.driver_time_accept_q3 - q.driver_time_accept_q1))) AS lower_fence, any_value((q.driver_time_accept_q3 + 1.5 * (q.driver_time_accept_q3 - q.driver_time_accept_q1))) AS upper_fence, count(*) FILTER (WHERE n.driver_time_accept < (q.driver_time_accept_q1 - 1.5 * (q.driver_time_accept_q3 - q.driver_time_accept_q1)) OR n.driver_time_accept > (q.driver_time_accept_q3 + 1.5 * (q.driver_time_accept_q3 - q.driver_time_accept_q1))) AS outliers, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.driver_time_accept < (q.driver_time_accept_q1 - 1.5 * (q.driver_time_accept_q3 - q.driver_time_accept_q1)) OR n.driver_time_accept > (q.driver_time_accept_q3 + 1.5 * (q.driver_time_accept_q3 - q.driver_time_accept_q1))) / count(*) * 100 END AS outlier_pct FROM n, q
UNION ALL
SELECT 'passenger_time_boarding' AS column_name, any_value(q.passenger_time_boarding_q1) AS q1, any_value(q.passenger_time_boarding_q3) AS q3, any_value(q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1) AS iqr, any_value((q.passenger_time_boarding_q1 - 1.5 * (q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1))) AS lower_fence, any_value((q.passenger_time_boarding_q3 + 1.5 * (q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1))) AS upper_fence, count(*) FILTER (WHERE n.passenger_time_boarding < (q.passenger_time_boarding_q1 - 1.5 * (q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1)) OR n.passenger_time_boarding > (q.passenger_time_boarding_q3 + 1.5 * (q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1))) AS outliers, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.passenger_time_boarding < (q.passenger_time_boarding_q1 - 1.5 * (q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1)) OR n.passenger_time_boarding > (q.passenger_time_boarding_q3 + 1.5 * (q.passenger_time_boarding_q3 - q.passenger_time_boarding_q1))) / count(*) * 100 END AS outlier_pct FROM n, q
UNION ALL
SELECT 'driver_ratings' AS column_name, any_value(q.driver_ratings_q1) AS q1, any_value(q.driver_ratings_q3) AS q3, any_value(q.driver_ratings_q3 - q.driver_ratings_q1) AS iqr, any_value((q.driver_ratings_q1 - 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1))) AS lower_fence, any_value((q.driver_ratings_q3 + 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1))) AS upper_fence, count(*) FILTER (WHERE n.driver_ratings < (q.driver_ratings_q1 - 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1)) OR n.driver_ratings > (q.driver_ratings_q3 + 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1))) AS outliers, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.driver_ratings < (q.driver_ratings_q1 - 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1)) OR n.driver_ratings > (q.driver_ratings_q3 + 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1))) / count(*) * 100 END AS outlier_pct FROM n, q
UNION ALL
SELECT 'customer_rating' AS column_name, any_value(q.customer_rating_q1) AS q1, any_value(q.customer_rating_q3) AS q3, any_value(q.customer_rating_q3 - q.customer_rating_q1) AS iqr, any_value((q.customer_rating_q1 - 1.5 * (q.customer_rating_q3 - q.customer_rating_q1))) AS lower_fence, any_value((q.customer_rating_q3 + 1.5 * (q.customer_rating_q3 - q.customer_rating_q1))) AS upper_fence, count(*) FILTER (WHERE n.customer_rating < (q.customer_rating_q1 - 1.5 * (q.customer_rating_q3 - q.customer_rating_q1)) OR n.customer_rating > (q.customer_rating_q3 + 1.5 * (q.customer_rating_q3 - q.customer_rating_q1))) AS outliers, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n.customer_rating < (q.customer_rating_q1 - 1.5 * (q.customer_rating_q3 - q.customer_rating_q1)) OR n.customer_rating > (q.customer_rating_q3 + 1.5 * (q.customer_rating_q3 - q.customer_rating_q1))) / count(*) * 100 END AS outlier_pct FROM n, q
