-- The first twenty trips by id.
SELECT * FROM road_trips ORDER BY id LIMIT 20
