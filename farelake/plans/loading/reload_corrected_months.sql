WITH earlier AS (
    SELECT * EXCLUDE (row_id, file_path) FROM stored_trips
), issues AS (
    SELECT * EXCLUDE (row_id) FROM $complete_raw_trips WHERE source_month IN (SELECT source_month FROM earlier)
), later AS (
    FROM issues UNION ALL FROM earlier WHERE source_month NOT IN (SELECT source_month FROM issues)
), sides AS (
    SELECT 'before' AS side, * FROM earlier
    UNION ALL SELECT 'after', * FROM later
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT
    source_month,
    if(source_month IN (SELECT source_month FROM issues), 'replaced', 'untouched') AS action,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'added') AS rows_added,
    count(*) FILTER (side = 'removed') AS rows_removed,
    sum(tip_amount) FILTER (side = 'after') AS tip_sum
FROM sides
GROUP BY source_month
