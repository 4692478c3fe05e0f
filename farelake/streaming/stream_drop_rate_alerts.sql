SELECT
    source_month,
    vendorid,
    count(*) AS rows_read,
    count(*) FILTER (dropped) AS rows_dropped,
    rows_dropped / rows_read AS drop_rate,
    rows_read >= 20 AND rows_dropped * 10 > rows_read AS is_alert
FROM (SELECT *, row_id NOT IN (SELECT row_id FROM $complete_raw_trips) AS dropped FROM raw_trips)
GROUP BY 1, 2
