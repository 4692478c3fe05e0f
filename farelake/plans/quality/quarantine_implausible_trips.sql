SELECT
    row_id,
    source_month,
    tpep_dropoff_datetime <= tpep_pickup_datetime
        OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR AS bad_duration,
    trip_distance <= 0 OR trip_distance > 200 AS bad_distance,
    tip_amount < 0 OR tip_amount > total_amount AS bad_amount,
    abs(date_diff('month', date_trunc('month', tpep_pickup_datetime), source_month)) > 2 AS bad_date
FROM stored_trips
WHERE bad_duration OR bad_distance OR bad_amount OR bad_date
