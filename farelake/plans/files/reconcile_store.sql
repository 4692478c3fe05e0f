SELECT
    file_path,
    CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN count(row_id) = 0 THEN 'no_rows' ELSE 'ok' END AS status,
    size_bytes,
    count(row_id) AS row_count,
    count(*) FILTER (date_trunc('month', tpep_pickup_datetime) <> source_month) AS rows_outside_month,
    min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup
FROM (FROM store_files WHERE regexp_full_match(file_path, '/store/trips/[^/]*\.parquet'))
FULL JOIN stored_trips USING (file_path)
GROUP BY 1, 3
