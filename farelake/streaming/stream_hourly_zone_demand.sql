SELECT
    pulocationid,
    date_trunc('hour', tpep_pickup_datetime) AS hour_start,
    count(*) AS trips,
    sum(passenger_count) AS passengers
FROM $timely_pickups
GROUP BY ALL
