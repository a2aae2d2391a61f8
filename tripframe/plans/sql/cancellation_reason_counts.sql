-- Cancellations per side and exact reason with the reason's share of its side.
WITH e AS (
  SELECT 'customer' AS side, canceled_by_customer AS reason FROM road_trips WHERE canceled_by_customer IS NOT NULL
  UNION ALL
  SELECT 'driver', canceled_by_driver FROM road_trips WHERE canceled_by_driver IS NOT NULL
), c AS (
  SELECT side, reason, count(*) AS cancellations FROM e GROUP BY side, reason
)
SELECT side, reason, cancellations,
       cancellations / sum(cancellations) OVER (PARTITION BY side) * 100 AS share_pct
FROM c
