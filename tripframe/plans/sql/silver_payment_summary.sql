-- Successful trips and mean fare per exact payment method, six decimals.
SELECT payment_method,
       count(*) AS rides,
       CAST(round(avg(booking_value), 6) AS DECIMAL(14, 6)) AS avg_value
FROM road_trips
WHERE booking_status = 'Success'
GROUP BY payment_method
