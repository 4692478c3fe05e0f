SELECT
    CASE grouping(borough, dolocationid) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS grain,
    borough,
    dolocationid,
    count(*) AS trips,
    sum(tip_amount) AS tip_sum,
    avg(tip_amount) AS avg_tip
FROM $trips_with_borough
GROUP BY ROLLUP (borough, dolocationid)
