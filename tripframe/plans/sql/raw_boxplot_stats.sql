-- Box, median, whiskers and outliers of the raw measures over successful raw rides.
WITH n AS (
  SELECT CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(booking_value) AS DOUBLE) END AS booking_value,
         CASE WHEN regexp_full_match(trim(ride_distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(ride_distance) AS DOUBLE) END AS ride_distance,
         CASE WHEN regexp_full_match(trim(v_tat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(v_tat) AS DOUBLE) END AS v_tat,
         CASE WHEN regexp_full_match(trim(c_tat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(c_tat) AS DOUBLE) END AS c_tat,
         CASE WHEN regexp_full_match(trim(driver_ratings), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(driver_ratings) AS DOUBLE) END AS driver_ratings,
         CASE WHEN regexp_full_match(trim(customer_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(customer_rating) AS DOUBLE) END AS customer_rating
  FROM raw_bookings WHERE booking_status = 'Success'
),
q AS (
  SELECT quantile_cont(booking_value, 0.25) AS booking_value_q1, quantile_cont(booking_value, 0.5) AS booking_value_q2, quantile_cont(booking_value, 0.75) AS booking_value_q3,
       quantile_cont(ride_distance, 0.25) AS ride_distance_q1, quantile_cont(ride_distance, 0.5) AS ride_distance_q2, quantile_cont(ride_distance, 0.75) AS ride_distance_q3,
       quantile_cont(v_tat, 0.25) AS v_tat_q1, quantile_cont(v_tat, 0.5) AS v_tat_q2, quantile_cont(v_tat, 0.75) AS v_tat_q3,
       quantile_cont(c_tat, 0.25) AS c_tat_q1, quantile_cont(c_tat, 0.5) AS c_tat_q2, quantile_cont(c_tat, 0.75) AS c_tat_q3,
       quantile_cont(driver_ratings, 0.25) AS driver_ratings_q1, quantile_cont(driver_ratings, 0.5) AS driver_ratings_q2, quantile_cont(driver_ratings, 0.75) AS driver_ratings_q3,
       quantile_cont(customer_rating, 0.25) AS customer_rating_q1, quantile_cont(customer_rating, 0.5) AS customer_rating_q2, quantile_cont(customer_rating, 0.75) AS customer_rating_q3
  FROM n
)
SELECT 'booking_value' AS column_name, any_value(q.booking_value_q1) AS q1, any_value(q.booking_value_q2) AS median, any_value(q.booking_value_q3) AS q3, least(any_value(q.booking_value_q1), min(n.booking_value) FILTER (WHERE n.booking_value >= (q.booking_value_q1 - 1.5 * (q.booking_value_q3 - q.booking_value_q1)))) AS whisker_low, greatest(any_value(q.booking_value_q3), max(n.booking_value) FILTER (WHERE n.booking_value <= (q.booking_value_q3 + 1.5 * (q.booking_value_q3 - q.booking_value_q1)))) AS whisker_high, count(*) FILTER (WHERE n.booking_value < (q.booking_value_q1 - 1.5 * (q.booking_value_q3 - q.booking_value_q1)) OR n.booking_value > (q.booking_value_q3 + 1.5 * (q.booking_value_q3 - q.booking_value_q1))) AS outliers FROM n, q
UNION ALL
SELECT 'ride_distance' AS column_name, any_value(q.ride_distance_q1) AS q1, any_value(q.ride_distance_q2) AS median, any_value(q.ride_distance_q3) AS q3, least(any_value(q.ride_distance_q1), min(n.ride_distance) FILTER (WHERE n.ride_distance >= (q.ride_distance_q1 - 1.5 * (q.ride_distance_q3 - q.ride_distance_q1)))) AS whisker_low, greatest(any_value(q.ride_distance_q3), max(n.ride_distance) FILTER (WHERE n.ride_distance <= (q.ride_distance_q3 + 1.5 * (q.ride_distance_q3 - q.ride_distance_q1)))) AS whisker_high, count(*) FILTER (WHERE n.ride_distance < (q.ride_distance_q1 - 1.5 * (q.ride_distance_q3 - q.ride_distance_q1)) OR n.ride_distance > (q.ride_distance_q3 + 1.5 * (q.ride_distance_q3 - q.ride_distance_q1))) AS outliers FROM n, q
UNION ALL
SELECT 'v_tat' AS column_name, any_value(q.v_tat_q1) AS q1, any_value(q.v_tat_q2) AS median, any_value(q.v_tat_q3) AS q3, least(any_value(q.v_tat_q1), min(n.v_tat) FILTER (WHERE n.v_tat >= (q.v_tat_q1 - 1.5 * (q.v_tat_q3 - q.v_tat_q1)))) AS whisker_low, greatest(any_value(q.v_tat_q3), max(n.v_tat) FILTER (WHERE n.v_tat <= (q.v_tat_q3 + 1.5 * (q.v_tat_q3 - q.v_tat_q1)))) AS whisker_high, count(*) FILTER (WHERE n.v_tat < (q.v_tat_q1 - 1.5 * (q.v_tat_q3 - q.v_tat_q1)) OR n.v_tat > (q.v_tat_q3 + 1.5 * (q.v_tat_q3 - q.v_tat_q1))) AS outliers FROM n, q
UNION ALL
SELECT 'c_tat' AS column_name, any_value(q.c_tat_q1) AS q1, any_value(q.c_tat_q2) AS median, any_value(q.c_tat_q3) AS q3, least(any_value(q.c_tat_q1), min(n.c_tat) FILTER (WHERE n.c_tat >= (q.c_tat_q1 - 1.5 * (q.c_tat_q3 - q.c_tat_q1)))) AS whisker_low, greatest(any_value(q.c_tat_q3), max(n.c_tat) FILTER (WHERE n.c_tat <= (q.c_tat_q3 + 1.5 * (q.c_tat_q3 - q.c_tat_q1)))) AS whisker_high, count(*) FILTER (WHERE n.c_tat < (q.c_tat_q1 - 1.5 * (q.c_tat_q3 - q.c_tat_q1)) OR n.c_tat > (q.c_tat_q3 + 1.5 * (q.c_tat_q3 - q.c_tat_q1))) AS outliers FROM n, q
UNION ALL
SELECT 'driver_ratings' AS column_name, any_value(q.driver_ratings_q1) AS q1, any_value(q.driver_ratings_q2) AS median, any_value(q.driver_ratings_q3) AS q3, least(any_value(q.driver_ratings_q1), min(n.driver_ratings) FILTER (WHERE n.driver_ratings >= (q.driver_ratings_q1 - 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1)))) AS whisker_low, greatest(any_value(q.driver_ratings_q3), max(n.driver_ratings) FILTER (WHERE n.driver_ratings <= (q.driver_ratings_q3 + 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1)))) AS whisker_high, count(*) FILTER (WHERE n.driver_ratings < (q.driver_ratings_q1 - 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1)) OR n.driver_ratings > (q.driver_ratings_q3 + 1.5 * (q.driver_ratings_q3 - q.driver_ratings_q1))) AS outliers FROM n, q
UNION ALL
SELECT 'customer_rating' AS column_name, any_value(q.customer_rating_q1) AS q1, any_value(q.customer_rating_q2) AS median, any_value(q.customer_rating_q3) AS q3, least(any_value(q.customer_rating_q1), min(n.customer_rating) FILTER (WHERE n.customer_rating >= (q.customer_rating_q1 - 1.5 * (q.customer_rating_q3 - q.customer_rating_q1)))) AS whisker_low, greatest(any_value(q.customer_rating_q3), max(n.customer_rating) FILTER (WHERE n.customer_rating <= (q.customer_rating_q3 + 1.5 * (q.customer_rating_q3 - q.customer_rating_q1)))) AS whisker_high, count(*) FILTER (WHERE n.customer_rating < (q.customer_rating_q1 - 1.5 * (q.customer_rating_q3 - q.customer_rating_q1)) OR n.customer_rating > (q.customer_rating_q3 + 1.5 * (q.customer_rating_q3 - q.customer_rating_q1))) AS outliers FROM n, q
