SELECT borough, count(*) AS trips, avg(tip_amount) AS avg_tip
FROM $clean_trips
LEFT JOIN $zones_in_csv ON location_id = dolocationid
WHERE source_month IN (SELECT source_month FROM $loadable_months)
GROUP BY ALL
ORDER BY avg_tip DESC
