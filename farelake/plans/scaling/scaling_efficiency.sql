SELECT
    log_name,
    experiment,
    workers AS setting,
    runs,
    first(median_seconds) OVER (PARTITION BY log_name, experiment ORDER BY workers) / nullif(median_seconds, 0)
        AS speedup,
    ideal_seconds / nullif(median_seconds, 0) AS efficiency
FROM (
    SELECT 'horizontal' AS experiment, * FROM $horizontal_scaling_report
    UNION ALL
    SELECT 'vertical', * FROM $vertical_scaling_report
)
