SELECT *
FROM $conformed_raw_trips
WHERE COLUMNS(*) IS NOT NULL
