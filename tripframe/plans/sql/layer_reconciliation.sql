-- Raw line counts against the lines the cleaning keeps.
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE booking_status = 'Driver Not Found') AS not_found_rows,
       count(*) FILTER (WHERE booking_status IS NULL) AS null_status_rows,
       count(*) - count(*) FILTER (WHERE booking_status = 'Driver Not Found')
                - count(*) FILTER (WHERE booking_status IS NULL) AS kept_rows,
       count(*) FILTER (WHERE booking_status = 'Success') AS successful_rows
FROM raw_bookings
