SELECT
    borough,
    count(*) FILTER (kept) AS kept_trips,
    count(*) FILTER (NOT kept) AS dropped_trips,
    avg(tip_amount) AS avg_tip_all,
    avg(tip_amount) FILTER (kept) AS avg_tip_kept,
    avg(tip_amount) FILTER (NOT kept) AS avg_tip_dropped
FROM (SELECT *, row_id IN (SELECT row_id FROM $complete_raw_trips) AS kept FROM raw_trips)
LEFT JOIN taxi_zones ON location_id = dolocationid
WHERE NOT isnan(tip_amount)
GROUP BY ALL
