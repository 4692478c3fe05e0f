SELECT
    borough,
    time_bucket(INTERVAL 6 HOUR, tpep_dropoff_datetime) - to_hours(hours_back) AS period_start,
    count(*) AS trips,
    avg(tip_amount) AS avg_tip
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM $complete_raw_trips)
LEFT JOIN taxi_zones ON location_id = dolocationid
WHERE tpep_dropoff_datetime >= source_month - INTERVAL 1 MONTH
    AND tpep_dropoff_datetime < source_month + INTERVAL 2 MONTH
GROUP BY ALL
