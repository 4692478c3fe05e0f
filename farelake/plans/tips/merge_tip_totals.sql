SELECT
    dolocationid,
    count(*) AS trips,
    count(*) FILTER (added) AS trips_added,
    sum(tip_amount) AS tip_sum,
    avg(tip_amount) AS avg_tip
FROM (
    SELECT dolocationid, tip_amount, false AS added FROM stored_trips
    UNION ALL
    SELECT dolocationid, tip_amount, true
    FROM $complete_raw_trips
    WHERE source_month NOT IN (SELECT source_month FROM stored_trips)
)
GROUP BY ALL
