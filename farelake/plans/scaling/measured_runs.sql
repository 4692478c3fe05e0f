SELECT *
FROM run_log
WHERE run > 0 AND NOT isnan(time_seconds)
