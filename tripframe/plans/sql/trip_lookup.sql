-- Successful Sedan trips requested in September 2023.
SELECT * FROM road_trips
WHERE date BETWEEN DATE '2023-09-01' AND DATE '2023-09-30'
  AND booking_status = 'Success' AND vehicle_type = 'Sedan'
