-- Trips per weekday (Monday 0) and hour of the request.
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(substring(time, 1, 2) AS INTEGER) AS hour,
       count(*) AS rides
FROM road_trips
WHERE date IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2
