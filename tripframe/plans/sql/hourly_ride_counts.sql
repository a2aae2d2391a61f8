-- Trips and successful trips per hour of the request time.
SELECT CAST(substring(time, 1, 2) AS INTEGER) AS hour,
       count(*) AS rides,
       count(*) FILTER (WHERE booking_status = 'Success') AS successful,
       count(*) FILTER (WHERE booking_status = 'Success') / count(*) * 100 AS success_pct
FROM road_trips
WHERE time IS NOT NULL
GROUP BY 1
