-- Successful raw rides per directed route of exact texts.
SELECT pickup_location, drop_location, count(*) AS rides
FROM raw_bookings
WHERE booking_status = 'Success'
GROUP BY pickup_location, drop_location
