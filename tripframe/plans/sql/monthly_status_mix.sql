-- Trips per month and exact status with the status's share of its month.
WITH m AS (
  SELECT date_trunc('month', date)::DATE AS month, booking_status, count(*) AS rides
  FROM road_trips WHERE date IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, booking_status, rides, rides / sum(rides) OVER (PARTITION BY month) * 100 AS share_pct
FROM m
