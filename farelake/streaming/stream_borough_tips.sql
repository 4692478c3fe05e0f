SELECT borough, count(*) AS trips, avg(tip_amount) AS avg_tip
FROM $complete_raw_trips
LEFT JOIN $load_lookup_tables ON doc_name = 'zones.json' AND code = dolocationid
GROUP BY ALL
