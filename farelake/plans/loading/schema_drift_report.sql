WITH months AS (
    SELECT source_month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
    FROM landed_files
    WHERE file_columns IS NOT NULL
    QUALIFY previous_month IS NOT NULL
), entries AS (
    SELECT source_month AS month, entry.column_name, entry.column_type
    FROM landed_files, unnest(file_columns) WITH ORDINALITY AS listed(entry, place)
    WHERE entry.column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_month, entry.column_name ORDER BY place) = 1
)
SELECT
    source_month,
    previous_month,
    column_name,
    CASE WHEN earlier.month IS NULL THEN 'added' WHEN later.month IS NULL THEN 'removed' ELSE 'retyped' END
        AS change_kind,
    earlier.column_type AS old_type,
    later.column_type AS new_type,
    column_name IN $trip_column_names AS is_trip_column
FROM (FROM months JOIN entries ON month = previous_month) AS earlier
FULL JOIN (FROM months JOIN entries ON month = source_month) AS later
    USING (source_month, previous_month, column_name)
WHERE change_kind <> 'retyped' OR old_type IS DISTINCT FROM new_type
