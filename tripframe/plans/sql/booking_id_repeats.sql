-- Booking ids on several landed lines: copies, distinct versions, files and arrival range.
SELECT booking_id,
       count(*) AS copies,
       count(DISTINCT (date, time, booking_id, booking_status, customer_id, vehicle_type,
                       pickup_location, drop_location, v_tat, c_tat, canceled_rides_by_customer,
                       canceled_rides_by_driver, incomplete_rides, incomplete_rides_reason,
                       booking_value, payment_method, ride_distance, driver_ratings,
                       customer_rating, vehicle_images, c20)) AS versions,
       count(DISTINCT source_file) AS files,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM raw_bookings
GROUP BY booking_id
HAVING count(*) > 1
