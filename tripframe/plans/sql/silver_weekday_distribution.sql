-- Trips per weekday (Monday 0) of the request date.
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'][isodow(date)] AS day_name,
       count(*) AS rides
FROM road_trips
WHERE date IS NOT NULL
GROUP BY 1, 2
ORDER BY weekday
