-- The walk as if there were no budget, cut off at the first month that finds the store full.
WITH unlimited AS (
    SELECT
        source_month,
        CASE
            WHEN strftime(source_month, '/store/trips/part_%Y_%m.parquet') IN (SELECT file_path FROM store_files)
                THEN 'skipped'
            ELSE coalesce(status, 'failed')
        END AS outcome,
        coalesce(rows_kept, 0) AS kept,
        (SELECT coalesce(sum(size_bytes), 0) FROM store_files) + coalesce(
            sum(size_bytes) FILTER (status = 'written')
                OVER (ORDER BY source_month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            0
        ) AS stored
    FROM (SELECT unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS source_month)
    LEFT JOIN $ingest_months USING (source_month)
    LEFT JOIN landed_files USING (source_month)
)
SELECT
    source_month,
    if(is_full, 'not_reached', outcome) AS status,
    if(is_full, min(stored) FILTER (is_full) OVER (), stored)::BIGINT AS bytes_before,
    if(is_full, 0, kept) AS rows_written
FROM (SELECT *, stored >= 30 * 1024 ** 3 AS is_full FROM unlimited)
