WITH landed AS (
    FROM (
        SELECT source_month, COLUMNS('count$|distance$|[^_]id$|type$|amount$')::DOUBLE
        FROM (FROM $conformed_raw_trips UNION ALL BY NAME FROM $conform_legacy_trips)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE source_month)))
), store AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS('count$|distance$|[^_]id$|type$|amount$')::DOUBLE FROM stored_trips)
        UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
    GROUP BY ALL
), steps AS (
    SELECT source_month, column_name, value, coalesce(isfinite(value), false)::INT AS in_month, 0 AS in_store
    FROM landed
    UNION ALL
    SELECT source_month, column_name, value, 0, n
    FROM (SELECT DISTINCT source_month, column_name FROM landed) JOIN store USING (column_name)
), shares AS (
    SELECT
        *,
        sum(in_month) OVER so_far / nullif(sum(in_month) OVER whole, 0)
            - sum(in_store) OVER so_far / nullif(sum(in_store) OVER whole, 0) AS gap
    FROM steps
    WINDOW whole AS (PARTITION BY source_month, column_name),
        so_far AS (PARTITION BY source_month, column_name ORDER BY value)
)
SELECT
    source_month,
    column_name,
    sum(in_month)::BIGINT AS month_values,
    sum(in_store)::BIGINT AS store_values,
    max(abs(gap)) AS ks_distance
FROM shares
GROUP BY ALL
