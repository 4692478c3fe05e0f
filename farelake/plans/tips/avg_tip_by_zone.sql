SELECT dolocationid, avg_tip, borough, label AS zone_name
FROM $avg_tip_by_location
LEFT JOIN $load_lookup_tables ON doc_name = 'zones.json' AND code = dolocationid
ORDER BY avg_tip DESC
