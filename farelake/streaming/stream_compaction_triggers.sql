SELECT
    folder,
    count(*) AS file_count,
    count(*) FILTER (size_bytes < 128 * 1024 ** 2) AS small_files,
    count(*) FILTER (size_bytes > 256 * 1024 ** 2) AS large_files,
    max(modified_at) AS last_modified,
    small_files >= 2 OR large_files >= 1 AS is_due
FROM $lake_parquet_files
GROUP BY folder
