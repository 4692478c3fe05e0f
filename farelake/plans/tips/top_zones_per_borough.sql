SELECT
    borough,
    row_number() OVER (PARTITION BY borough ORDER BY round(avg_tip, 6) DESC, dolocationid)::INT AS place,
    dolocationid,
    zone_name,
    trips,
    avg_tip
FROM (SELECT dolocationid, count(*) AS trips, avg(tip_amount) AS avg_tip FROM stored_trips GROUP BY ALL)
LEFT JOIN taxi_zones ON location_id = dolocationid
WHERE trips >= 10
QUALIFY place <= 3
