-- Trips per exact vehicle type.
SELECT vehicle_type, count(*) AS rides
FROM road_trips
GROUP BY vehicle_type
ORDER BY rides DESC, vehicle_type NULLS LAST
