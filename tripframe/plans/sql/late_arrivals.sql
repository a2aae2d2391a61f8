-- Landed lines that arrived more than 48 hours after the request moment.
WITH b AS (
  SELECT booking_id, source_file, received_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS booked_at
  FROM raw_bookings
)
SELECT booking_id, source_file, booked_at, received_at,
       date_diff('microsecond', booked_at, received_at) / 3600000000.0 AS hours_late
FROM b
WHERE booked_at IS NOT NULL AND date_diff('microsecond', booked_at, received_at) / 3600000000.0 > 48
