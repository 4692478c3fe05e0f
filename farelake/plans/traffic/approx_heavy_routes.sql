SELECT pulocationid, dolocationid, count(*) AS trips_estimate
FROM stored_trips
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM stored_trips)
