-- The ten most frequent successful raw routes with a short label.
SELECT pickup_location, drop_location, count(*) AS rides,
       substring(pickup_location, 1, 10) || ' → ' || substring(drop_location, 1, 10) AS route_label
FROM raw_bookings
WHERE booking_status = 'Success'
GROUP BY pickup_location, drop_location
ORDER BY rides DESC, pickup_location NULLS LAST, drop_location NULLS LAST
LIMIT 10
