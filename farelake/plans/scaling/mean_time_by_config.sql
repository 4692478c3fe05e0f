SELECT log_name, workers, total_cores, executor_memory, count(*) AS runs, avg(time_seconds) AS mean_seconds
FROM $measured_runs
GROUP BY ALL
