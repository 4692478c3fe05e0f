SELECT
    *,
    first(median_seconds * total_cores) OVER (PARTITION BY log_name ORDER BY total_cores) / total_cores
        AS ideal_seconds
FROM (
    SELECT log_name, total_cores, count(*) AS runs, median(time_seconds) AS median_seconds
    FROM $measured_runs
    WHERE experiment = 'vertical' AND total_cores > 0
    GROUP BY ALL
)
