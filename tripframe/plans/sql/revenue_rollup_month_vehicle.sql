-- Successful rides and revenue by month and vehicle, with month subtotals and a total.
SELECT CASE grouping(date_trunc('month', date)::DATE, vehicle_type)
         WHEN 0 THEN 'month_vehicle' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       date_trunc('month', date)::DATE AS month,
       vehicle_type,
       count(*) AS rides,
       CAST(coalesce(sum(booking_value), 0) AS DECIMAL(20, 2)) AS revenue
FROM road_trips
WHERE booking_status = 'Success' AND date IS NOT NULL
GROUP BY ROLLUP (date_trunc('month', date)::DATE, vehicle_type)
