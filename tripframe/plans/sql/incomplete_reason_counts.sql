-- Incomplete rides per stated reason and how many are flagged incomplete.
SELECT incomplete_rides_reason AS reason,
       count(*) AS rides,
       count(*) FILTER (WHERE incomplete_rides) AS flagged
FROM road_trips
WHERE incomplete_rides_reason IS NOT NULL
GROUP BY 1
ORDER BY rides DESC, reason
