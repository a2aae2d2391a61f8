-- Acceptance and boarding wait counts, means and medians per vehicle type.
SELECT vehicle_type,
       count(driver_time_accept) AS accept_n,
       avg(CAST(driver_time_accept AS DOUBLE)) AS accept_mean,
       quantile_cont(CAST(driver_time_accept AS DOUBLE), 0.5) AS accept_median,
       count(passenger_time_boarding) AS board_n,
       avg(CAST(passenger_time_boarding AS DOUBLE)) AS board_mean,
       quantile_cont(CAST(passenger_time_boarding AS DOUBLE), 0.5) AS board_median
FROM road_trips
GROUP BY vehicle_type
