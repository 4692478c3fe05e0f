WITH landed AS (
    SELECT source_month, count(*) AS n_read
    FROM (SELECT source_month FROM raw_trips UNION ALL SELECT source_month FROM legacy_trips)
    GROUP BY ALL
), kept AS (
    SELECT source_month, count(*) AS n_kept, sum(tip_amount) AS tips FROM $clean_trips GROUP BY ALL
), judged AS (
    SELECT
        *,
        CASE
            WHEN strftime(source_month, '/store/trips/part_%Y_%m.parquet') IN (SELECT file_path FROM store_files)
                THEN 'skipped'
            WHEN source_month NOT IN (SELECT source_month FROM $loadable_months) THEN 'failed'
            WHEN n_kept IS NULL THEN 'empty'
            ELSE 'written'
        END AS status
    FROM landed_files
    LEFT JOIN landed USING (source_month)
    LEFT JOIN kept USING (source_month)
)
SELECT
    source_month,
    status,
    coalesce(n_read, 0) AS rows_read,
    coalesce(n_kept, 0) AS rows_kept,
    rows_read - rows_kept AS rows_dropped,
    coalesce(tips, 0) AS tip_sum
FROM judged
WHERE status IN ('empty', 'written')
UNION ALL BY NAME
SELECT source_month, status FROM judged WHERE status IN ('skipped', 'failed')
