SELECT
    *,
    coalesce(sum(month_bytes) OVER newer, 0)::BIGINT AS newer_bytes,
    newer_bytes < 30 * 1024 ** 3 AS within_budget
FROM (
    SELECT folder, source_month, count(*) AS file_count, sum(size_bytes)::BIGINT AS month_bytes
    FROM $file_manifest
    JOIN lake_files USING (file_path)
    WHERE source_month IS NOT NULL
    GROUP BY ALL
)
WINDOW newer AS (PARTITION BY folder ORDER BY source_month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
