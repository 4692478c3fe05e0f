WITH monthly AS (
    SELECT
        borough,
        date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
        count(*) AS trips,
        sum(tip_amount) AS tips
    FROM $trips_with_borough
    GROUP BY ALL
)
SELECT
    this.borough,
    this.pickup_month,
    this.trips,
    this.tips / this.trips AS avg_tip,
    max(past.tips / past.trips) FILTER (past.pickup_month + INTERVAL 1 MONTH = this.pickup_month)
        AS avg_tip_month_before,
    max(past.tips / past.trips) FILTER (past.pickup_month + INTERVAL 1 YEAR = this.pickup_month)
        AS avg_tip_year_before,
    sum(past.tips) / sum(past.trips) AS avg_tip_to_date
FROM monthly AS this
JOIN monthly AS past ON past.borough IS NOT DISTINCT FROM this.borough AND past.pickup_month <= this.pickup_month
GROUP BY ALL
