SELECT log_name, workers, run, total_cores, round(time_seconds, 2) AS time_seconds
FROM $measured_runs
