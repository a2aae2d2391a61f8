WITH active AS (
  SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month, vehicle_type, customer_id
  FROM road_trips
  WHERE date IS NOT NULL AND customer_id IS NOT NULL
),
marked AS (
  SELECT a.month, a.vehicle_type, a.customer_id,
    NOT EXISTS (
      SELECT 1 FROM active b
      WHERE b.customer_id = a.customer_id AND b.month = a.month + INTERVAL 1 MONTH
    ) AS churned
  FROM active a
)
SELECT month, vehicle_type, COUNT(*) AS active_riders,
  COUNT(*) FILTER (WHERE churned) AS churned_riders,
  100.0 * COUNT(*) FILTER (WHERE churned) / COUNT(*) AS churn_pct
FROM marked
WHERE month < (SELECT MAX(month) FROM active)
GROUP BY month, vehicle_type
