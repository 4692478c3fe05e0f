SELECT min(row_id) AS row_id, arg_min(source_month, row_id) AS source_month, count(*) AS copies
FROM stored_trips
GROUP BY
    tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    pulocationid, dolocationid, payment_type, tip_amount, total_amount
