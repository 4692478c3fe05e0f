SELECT
    pulocationid,
    dolocationid,
    count(*) AS trips,
    median(seconds) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds,
    median(trip_distance * 3600 / seconds) AS median_mph
FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds FROM stored_trips)
WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
