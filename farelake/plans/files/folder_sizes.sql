SELECT
    file_path[:slash - 1] AS folder,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS logical_bytes,
    logical_bytes / 1024 ** 3 AS size_gib,
    size_gib >= 30 AS budget_reached
FROM (SELECT *, unnest(generate_series(2, length(file_path))) AS slash FROM lake_files)
WHERE file_path[slash] = '/'
GROUP BY 1
