SELECT unnest([
    'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'ratecodeid',
    'pulocationid', 'dolocationid', 'payment_type', 'tip_amount', 'total_amount'
]) AS column_name
