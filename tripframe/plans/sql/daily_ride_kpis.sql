-- Daily bookings, outcomes, revenue and mean distance of successful trips.
SELECT date,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Success') AS successful,
       count(*) FILTER (WHERE booking_status = 'Canceled by Driver') AS driver_cancelled,
       count(*) FILTER (WHERE booking_status = 'Canceled by Customer') AS customer_cancelled,
       count(*) FILTER (WHERE booking_status = 'Incomplete') AS incomplete,
       CAST(coalesce(sum(booking_value) FILTER (WHERE booking_status = 'Success'), 0) AS DECIMAL(20, 2)) AS revenue,
       avg(ride_distance) FILTER (WHERE booking_status = 'Success') AS avg_distance
FROM road_trips
GROUP BY date
