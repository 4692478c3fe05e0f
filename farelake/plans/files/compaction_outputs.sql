-- The outputs of one pass over every folder of both listings, numbered by sorting them as emitted.
WITH files AS (
    SELECT
        *,
        regexp_replace(file_path, '/[^/]*$', '') AS folder,
        size_bytes < 128 * 1024 ** 2 AS is_small,
        size_bytes > 256 * 1024 ** 2 AS is_large
    FROM (SELECT 'lake' AS listing, * FROM lake_files UNION ALL SELECT 'store', * FROM store_files)
    WHERE file_path LIKE '%.parquet'
), pairs AS (
    SELECT *, lead(file_path) OVER walk AS partner, lead(size_bytes, 1, 0) OVER walk AS partner_bytes
    FROM files
    WHERE is_small
    WINDOW walk AS (PARTITION BY listing, folder ORDER BY file_path)
    QUALIFY row_number() OVER walk % 2 = 1
), outputs(listing, folder, action, first_source, second_source, half, planned_bytes) AS (
    SELECT listing, folder, 'keep', file_path, NULL, 0, size_bytes FROM files WHERE NOT is_small AND NOT is_large
    UNION ALL SELECT listing, folder, 'split', file_path, NULL, 0, size_bytes // 2 FROM files WHERE is_large
    UNION ALL SELECT listing, folder, 'split', file_path, NULL, 1, (size_bytes + 1) // 2 FROM files WHERE is_large
    UNION ALL
    SELECT
        listing, folder, if(partner IS NULL, 'leftover', 'merge'), file_path, partner, 0, size_bytes + partner_bytes
    FROM pairs
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY listing, folder ORDER BY action = 'leftover', coalesce(second_source, first_source), half
    ) - 1 AS out_no
FROM outputs
