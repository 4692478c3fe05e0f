SELECT
    log_name,
    workers,
    total_cores,
    executor_memory,
    avg(time_seconds) FILTER (run = 0) AS warmup_seconds,
    avg(time_seconds) FILTER (run > 0) AS mean_seconds,
    warmup_seconds - mean_seconds AS overhead_seconds
FROM run_log
WHERE NOT isnan(time_seconds)
GROUP BY 1, 2, 3, 4
HAVING overhead_seconds IS NOT NULL
