WITH pool AS (
    SELECT *, true AS landed FROM raw_bookings
    UNION ALL BY NAME
    SELECT *, false AS landed FROM booking_corrections
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY received_at DESC, source_file DESC,
        "date" DESC NULLS LAST, "time" DESC NULLS LAST, booking_status DESC NULLS LAST,
        customer_id DESC NULLS LAST, vehicle_type DESC NULLS LAST, pickup_location DESC NULLS LAST,
        drop_location DESC NULLS LAST, v_tat DESC NULLS LAST, c_tat DESC NULLS LAST,
        canceled_rides_by_customer DESC NULLS LAST, canceled_rides_by_driver DESC NULLS LAST,
        incomplete_rides DESC NULLS LAST, incomplete_rides_reason DESC NULLS LAST,
        booking_value DESC NULLS LAST) AS place_of_all,
        row_number() OVER (PARTITION BY booking_id, landed ORDER BY received_at DESC) AS place
    FROM pool
),
versions AS (
    SELECT false AS corrected, "date", booking_status, booking_value FROM ranked WHERE landed AND place = 1
    UNION ALL
    SELECT true, "date", booking_status, booking_value FROM ranked WHERE place_of_all = 1
),
counting AS (
    SELECT corrected,
        CAST(date_trunc('month', CASE WHEN regexp_full_match(left("date", 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(left("date", 10) AS DATE) END) AS DATE) AS month,
        coalesce(CASE WHEN regexp_full_match(trim(booking_value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(booking_value) AS DECIMAL(10, 2)) END, 0) AS fare
    FROM versions
    WHERE booking_status = 'Success'
)
SELECT month,
    count(*) FILTER (WHERE NOT corrected) AS landed_rides,
    count(*) FILTER (WHERE corrected) AS corrected_rides,
    coalesce(sum(fare) FILTER (WHERE NOT corrected), 0) AS landed_revenue,
    coalesce(sum(fare) FILTER (WHERE corrected), 0) AS corrected_revenue,
    coalesce(sum(fare) FILTER (WHERE corrected), 0) - coalesce(sum(fare) FILTER (WHERE NOT corrected), 0) AS revenue_change
FROM counting
GROUP BY month
