SELECT 'raw' AS origin, * FROM $complete_raw_trips
UNION ALL
SELECT 'legacy', * FROM $conform_legacy_trips WHERE COLUMNS(*) IS NOT NULL
