-- Per-rider bookings, outcomes, spend on successful trips and first and last dates.
SELECT customer_id,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Success') AS successful,
       count(*) FILTER (WHERE booking_status = 'Canceled by Customer') AS customer_cancelled,
       CAST(coalesce(sum(booking_value) FILTER (WHERE booking_status = 'Success'), 0) AS DECIMAL(20, 2)) AS spend,
       min(date) AS first_date,
       max(date) AS last_date
FROM road_trips
GROUP BY customer_id
