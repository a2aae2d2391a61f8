-- Routes holding at least one percent of successful trips, with exact counts.
WITH ok AS (SELECT * FROM road_trips WHERE booking_status = 'Success')
SELECT pickup_location, drop_location, count(*) AS approx_rides
FROM ok
GROUP BY pickup_location, drop_location
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ok)
