SELECT
    dolocationid,
    count(*) OVER (PARTITION BY dolocationid) AS trips_seen,
    row_id AS last_row_id,
    tpep_dropoff_datetime AS last_dropoff,
    tip_amount AS last_tip
FROM $complete_raw_trips
WHERE tpep_pickup_datetime::DATE <= last_day(source_month)
QUALIFY row_number() OVER (PARTITION BY dolocationid ORDER BY tpep_dropoff_datetime DESC, row_id DESC) = 1
