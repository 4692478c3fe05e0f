SELECT
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    source_month,
    date_diff('month', pickup_month, source_month)::INT AS months_late,
    count(*) AS trips,
    sum(tip_amount) AS tip_sum
FROM stored_trips
GROUP BY ALL
