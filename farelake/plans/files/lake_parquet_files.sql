SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder, regexp_extract(file_path, '[^/]*$') AS file_name
FROM lake_files
WHERE file_path LIKE '%.parquet'
