SELECT
    file_path,
    folder,
    file_name,
    file_name[:-9] AS stem,
    try_strptime(regexp_extract(file_name, '^part_(\d{4}_\d\d)', 1), '%Y_%m')::DATE AS source_month,
    size_bytes / 1024 ** 2 AS size_mib,
    CASE WHEN size_mib < 128 THEN 'small' WHEN size_mib > 256 THEN 'large' ELSE 'ok' END AS size_class
FROM $lake_parquet_files
