WITH boroughs AS (
    SELECT borough, count(*) AS trips, avg(tip_amount) AS mean, var_samp(tip_amount) AS spread
    FROM $trips_with_borough
    GROUP BY ALL
    HAVING trips >= 2
)
SELECT
    a.borough AS borough_a,
    b.borough AS borough_b,
    a.trips AS trips_a,
    b.trips AS trips_b,
    a.mean AS avg_tip_a,
    b.mean AS avg_tip_b,
    sqrt(a.spread / a.trips + b.spread / b.trips) AS std_error,
    (a.mean - b.mean) / nullif(std_error, 0) AS t_value
FROM boroughs AS a
JOIN boroughs AS b ON a.borough < b.borough
