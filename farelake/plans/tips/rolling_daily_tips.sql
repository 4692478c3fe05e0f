WITH calendar AS (
    SELECT unnest(generate_series(min(source_month), last_day(max(source_month)), INTERVAL 1 DAY))::DATE AS day
    FROM stored_trips
), daily AS (
    SELECT borough, tpep_pickup_datetime::DATE AS day, count(*) AS n, sum(tip_amount) AS tips
    FROM $trips_with_borough
    WHERE tpep_pickup_datetime::DATE IN (FROM calendar)
    GROUP BY ALL
), grid AS (
    SELECT borough, unnest((SELECT list(day) FROM calendar)) AS day FROM (SELECT DISTINCT borough FROM daily)
)
SELECT
    grid.borough,
    grid.day AS pickup_date,
    coalesce(n, 0) AS trips,
    tips / n AS avg_tip,
    coalesce(sum(n) OVER week, 0)::BIGINT AS trips_7d,
    sum(tips) OVER week / sum(n) OVER week AS avg_tip_7d
FROM grid
LEFT JOIN daily ON daily.borough IS NOT DISTINCT FROM grid.borough AND daily.day = grid.day
WINDOW week AS (PARTITION BY grid.borough ORDER BY grid.day ROWS 6 PRECEDING)
