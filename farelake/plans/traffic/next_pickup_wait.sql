SELECT
    dolocationid,
    count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS matched_dropoffs,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT arrival.dolocationid, epoch(departure.tpep_pickup_datetime - arrival.tpep_dropoff_datetime) AS wait
    FROM stored_trips AS arrival
    ASOF LEFT JOIN stored_trips AS departure
        ON departure.pulocationid = arrival.dolocationid
        AND arrival.tpep_dropoff_datetime < departure.tpep_pickup_datetime
)
GROUP BY ALL
