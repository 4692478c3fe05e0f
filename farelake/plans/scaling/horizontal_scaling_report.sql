SELECT *, first(median_seconds * workers) OVER (PARTITION BY log_name ORDER BY workers) / workers AS ideal_seconds
FROM (
    SELECT log_name, workers, count(*) AS runs, median(time_seconds) AS median_seconds
    FROM $measured_runs
    WHERE experiment = 'horizontal' AND workers > 0
    GROUP BY ALL
)
