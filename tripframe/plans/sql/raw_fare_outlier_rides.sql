-- Successful raw rides whose numeric fare lies outside the IQR fences.
WITH ok AS (
  SELECT *, CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(booking_value) AS DOUBLE) END AS __fare
  FROM raw_bookings WHERE booking_status = 'Success'
),
q AS (SELECT quantile_cont(__fare, 0.25) AS q1, quantile_cont(__fare, 0.75) AS q3 FROM ok)
SELECT ok.* EXCLUDE (__fare)
FROM ok, q
WHERE ok.__fare < q.q1 - 1.5 * (q.q3 - q.q1) OR ok.__fare > q.q3 + 1.5 * (q.q3 - q.q1)
