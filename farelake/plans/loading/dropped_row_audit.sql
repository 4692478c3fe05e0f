WITH landed AS (
    SELECT 'raw' AS origin, row_id, source_month, COLUMNS(* EXCLUDE (row_id, source_month)) IS NULL FROM raw_trips
    UNION ALL BY NAME
    SELECT 'legacy' AS origin, row_id, source_month, COLUMNS(* EXCLUDE (row_id, source_month)) IS NULL
    FROM legacy_trips
), conformed AS (
    SELECT origin, row_id, COLUMNS(* EXCLUDE (origin, row_id, source_month)) IS NULL
    FROM (SELECT 'raw' AS origin, * FROM $conformed_raw_trips UNION ALL SELECT 'legacy', * FROM $conform_legacy_trips)
), cells AS (
    SELECT *, count_if(unusable) OVER (PARTITION BY origin, row_id) AS faults
    FROM (UNPIVOT landed ON COLUMNS(* EXCLUDE (origin, row_id, source_month)) INTO NAME column_name VALUE absent)
    JOIN (UNPIVOT conformed ON COLUMNS(* EXCLUDE (origin, row_id)) INTO NAME column_name VALUE unusable)
        USING (origin, row_id, column_name)
)
SELECT
    source_month,
    column_name,
    count(*) AS rows_read,
    count(*) FILTER (faults > 0) AS rows_dropped,
    count(*) FILTER (absent) AS null_values,
    count(*) FILTER (unusable AND NOT absent) AS bad_values,
    count(*) FILTER (unusable AND faults = 1) AS sole_cause
FROM cells
GROUP BY ALL
