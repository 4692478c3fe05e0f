SELECT
    source_month,
    row_number() OVER (PARTITION BY source_month ORDER BY row_id)::INT AS row_no,
    * EXCLUDE (source_month, vendorid, store_and_fwd_flag, fare_amount, tolls_amount, airport_fee, meter_note)
FROM raw_trips
QUALIFY row_no <= 5
