WITH departures AS (
    SELECT pulocationid AS location_id, hour(tpep_pickup_datetime) AS hour_of_day, count(*) AS n
    FROM stored_trips
    GROUP BY ALL
), arrivals AS (
    SELECT dolocationid AS location_id, hour(tpep_dropoff_datetime) AS hour_of_day, count(*) AS n
    FROM stored_trips
    GROUP BY ALL
), grid AS (
    SELECT location_id, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT location_id FROM departures UNION SELECT location_id FROM arrivals)
)
SELECT
    grid.*,
    coalesce(departures.n, 0) AS pickups,
    coalesce(arrivals.n, 0) AS dropoffs,
    dropoffs - pickups AS net_flow,
    sum(net_flow) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM grid
LEFT JOIN departures USING (location_id, hour_of_day)
LEFT JOIN arrivals USING (location_id, hour_of_day)
