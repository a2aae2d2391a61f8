-- The twenty riders with the greatest spend on successful trips.
SELECT customer_id,
       count(*) FILTER (WHERE booking_status = 'Success') AS successful,
       CAST(coalesce(sum(booking_value) FILTER (WHERE booking_status = 'Success'), 0) AS DECIMAL(20, 2)) AS spend
FROM road_trips
WHERE customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY spend DESC, customer_id
LIMIT 20
