SELECT
    dolocationid,
    count(*) AS trips,
    quantile_cont(tip_amount, 0.25) AS p25_tip,
    quantile_cont(tip_amount, 0.5) AS median_tip,
    quantile_cont(tip_amount, 0.75) AS p75_tip,
    quantile_cont(tip_amount, 0.9) AS p90_tip,
    quantile_cont(tip_amount, 0.99) AS p99_tip
FROM stored_trips
GROUP BY ALL
