SELECT
    log_name,
    count(*) AS runs,
    regr_intercept(time_seconds, 1 / total_cores) AS serial_seconds,
    regr_slope(time_seconds, 1 / total_cores) AS parallel_seconds
FROM $measured_runs
WHERE total_cores > 0 AND isfinite(time_seconds)
GROUP BY ALL
HAVING count(DISTINCT total_cores) >= 2
