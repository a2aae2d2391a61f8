WITH pool AS (
    SELECT * FROM raw_bookings
    UNION ALL BY NAME
    SELECT * FROM booking_corrections
),
fields AS (
    SELECT booking_id, received_at, source_file,
        row("date", "time", "booking_id", "booking_status", "customer_id", "vehicle_type",
            "pickup_location", "drop_location", "v_tat", "c_tat", "canceled_rides_by_customer",
            "canceled_rides_by_driver", "incomplete_rides", "incomplete_rides_reason", "booking_value",
            "payment_method", "ride_distance", "driver_ratings", "customer_rating", "vehicle_images",
            "c20") AS line
    FROM pool
),
counting AS (
    SELECT *
    FROM fields
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, received_at
        ORDER BY source_file DESC,
            line[1] DESC NULLS LAST, line[2] DESC NULLS LAST, line[3] DESC NULLS LAST,
            line[4] DESC NULLS LAST, line[5] DESC NULLS LAST, line[6] DESC NULLS LAST,
            line[7] DESC NULLS LAST, line[8] DESC NULLS LAST, line[9] DESC NULLS LAST,
            line[10] DESC NULLS LAST, line[11] DESC NULLS LAST, line[12] DESC NULLS LAST,
            line[13] DESC NULLS LAST, line[14] DESC NULLS LAST, line[15] DESC NULLS LAST,
            line[16] DESC NULLS LAST, line[17] DESC NULLS LAST, line[18] DESC NULLS LAST,
            line[19] DESC NULLS LAST, line[20] DESC NULLS LAST, line[21] DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT *
    FROM counting
    WINDOW arrivals AS (PARTITION BY booking_id ORDER BY received_at)
    QUALIFY row_number() OVER arrivals = 1
        OR line IS DISTINCT FROM lag(line) OVER arrivals
)
SELECT booking_id,
    row_number() OVER arrivals AS version,
    received_at AS valid_from,
    lead(received_at) OVER arrivals AS valid_to,
    source_file,
    line[1] AS "date", line[2] AS "time", line[4] AS "booking_status",
    line[5] AS "customer_id", line[6] AS "vehicle_type", line[7] AS "pickup_location",
    line[8] AS "drop_location", line[9] AS "v_tat", line[10] AS "c_tat",
    line[11] AS "canceled_rides_by_customer", line[12] AS "canceled_rides_by_driver",
    line[13] AS "incomplete_rides", line[14] AS "incomplete_rides_reason",
    line[15] AS "booking_value", line[16] AS "payment_method", line[17] AS "ride_distance",
    line[18] AS "driver_ratings", line[19] AS "customer_rating", line[20] AS "vehicle_images",
    line[21] AS "c20"
FROM starts
WINDOW arrivals AS (PARTITION BY booking_id ORDER BY received_at)
