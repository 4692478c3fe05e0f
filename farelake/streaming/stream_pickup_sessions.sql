WITH paused AS (
    SELECT
        pulocationid,
        tpep_pickup_datetime AS pickup,
        pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 30 MINUTE AS after_pause
    FROM $timely_pickups
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM paused
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips
FROM numbered
GROUP BY pulocationid, spell
