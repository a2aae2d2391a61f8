-- Successful raw rides and mean numeric fare per exact payment method.
SELECT payment_method,
       count(*) AS rides,
       avg(CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(booking_value) AS DOUBLE) END) AS avg_value
FROM raw_bookings
WHERE booking_status = 'Success'
GROUP BY payment_method
