-- One running count over all time, with an empty event at each midnight on which a trip ends.
WITH spans AS (
    SELECT tpep_pickup_datetime AS begins, tpep_dropoff_datetime AS ends
    FROM stored_trips
    WHERE ends > begins AND ends <= begins + INTERVAL 24 HOUR
), events(instant, change) AS (
    SELECT begins, 1 FROM spans
    UNION ALL SELECT ends, -1 FROM spans
    UNION ALL SELECT ends::DATE::TIMESTAMP, 0 FROM spans
), levels AS (
    SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM events
)
SELECT instant::DATE AS trip_date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
