SELECT
    payment_type,
    ratecodeid,
    payment_label,
    rate_label,
    count(*) AS trips,
    avg(stored_trips.tip_amount) AS avg_tip,
    avg((stored_trips.tip_amount > 0)::INT) AS tipped_share
FROM stored_trips
JOIN $enrich_trips USING (row_id)
GROUP BY ALL
