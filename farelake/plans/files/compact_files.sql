WITH halves AS (
    SELECT
        file_path,
        tip_amount,
        (row_number() OVER (file ORDER BY row_id) > count(*) OVER file // 2)::INT AS half
    FROM stored_trips
    WINDOW file AS (PARTITION BY file_path)
), sources AS (
    SELECT *, unnest([first_source, second_source]) AS file_path
    FROM $compaction_outputs
    WHERE listing = 'store' AND folder = '/store/trips'
)
SELECT
    printf('part_%04d.parquet', out_no) AS out_name,
    action,
    first_source,
    second_source,
    count(tip_amount) AS row_count,
    coalesce(sum(tip_amount), 0) AS tip_sum
FROM sources
LEFT JOIN halves ON halves.file_path = sources.file_path AND (action <> 'split' OR halves.half = sources.half)
GROUP BY ALL
