-- The raw trips in the stored types, with null for NaN and for ids beyond 32 bits.
SELECT
    row_id,
    source_month,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    passenger_count::DOUBLE AS passenger_count,
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    if(isnan(ratecodeid), NULL, ratecodeid) AS ratecodeid,
    try_cast(pulocationid AS INT) AS pulocationid,
    try_cast(dolocationid AS INT) AS dolocationid,
    payment_type::BIGINT AS payment_type,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    if(isnan(total_amount), NULL, total_amount) AS total_amount
FROM raw_trips
