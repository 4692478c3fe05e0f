SELECT DISTINCT * EXCLUDE (row_id, source_month)
FROM $complete_raw_trips
