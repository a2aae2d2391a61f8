-- Raw lines per exact booking status with share of all lines, one decimal.
SELECT booking_status,
       count(*) AS rides,
       round(count(*) / (SELECT count(*) FROM raw_bookings) * 100, 1) AS share_pct
FROM raw_bookings
GROUP BY booking_status
ORDER BY rides DESC, booking_status NULLS LAST
