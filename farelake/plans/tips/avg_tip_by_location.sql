SELECT dolocationid, avg(tip_amount) AS avg_tip
FROM stored_trips
GROUP BY ALL
