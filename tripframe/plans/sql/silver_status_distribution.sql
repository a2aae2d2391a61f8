-- Trips per exact booking status with share of all trips, one decimal.
SELECT booking_status,
       count(*) AS rides,
       round(count(*) / (SELECT count(*) FROM road_trips) * 100, 1) AS share_pct
FROM road_trips
GROUP BY booking_status
ORDER BY rides DESC, booking_status NULLS LAST
