SELECT borough, avg(tip_amount) AS avg_tip
FROM stored_trips
LEFT JOIN $load_lookup_tables ON doc_name = 'zones.json' AND code = dolocationid
GROUP BY ALL
ORDER BY avg_tip DESC
