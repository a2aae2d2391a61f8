-- The trips table keeping, among rows equal but for id, the smallest id.
SELECT min(id) AS id, date, time, booking_status, customer_id, vehicle_type, pickup_location,
       drop_location, driver_time_accept, passenger_time_boarding, canceled_by_customer,
       canceled_by_driver, incomplete_rides, incomplete_rides_reason, booking_value,
       payment_method, ride_distance, driver_ratings, customer_rating
FROM road_trips
GROUP BY ALL
