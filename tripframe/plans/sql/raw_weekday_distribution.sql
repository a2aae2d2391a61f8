-- Raw lines per weekday (Monday 0) of the valid yyyy-MM-dd date prefix.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(substring(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substring(date, 1, 10), '%Y-%m-%d') END AS day
  FROM raw_bookings
)
SELECT CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'][isodow(day)] AS day_name,
       count(*) AS rides
FROM d
WHERE day IS NOT NULL
GROUP BY 1, 2
ORDER BY weekday
