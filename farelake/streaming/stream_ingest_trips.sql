SELECT
    raw_trips.source_month,
    count(kept.row_id) AS rows_stored,
    count(*) - rows_stored AS rows_rejected,
    coalesce(sum(kept.tip_amount), 0) AS tip_sum
FROM raw_trips
LEFT JOIN $complete_raw_trips AS kept ON kept.row_id = raw_trips.row_id
GROUP BY 1
