WITH labels AS $load_lookup_tables
SELECT
    row_id,
    pickup.borough AS pickup_borough,
    pickup.label AS pickup_zone,
    dropoff.borough AS dropoff_borough,
    dropoff.label AS dropoff_zone,
    payment.label AS payment_label,
    rate.label AS rate_label,
    tip_amount
FROM stored_trips
LEFT JOIN labels AS pickup ON pickup.doc_name = 'zones.json' AND pickup.code = pulocationid
LEFT JOIN labels AS dropoff ON dropoff.doc_name = 'zones.json' AND dropoff.code = dolocationid
LEFT JOIN labels AS payment ON payment.doc_name = 'payment_types.json' AND payment.code = payment_type
LEFT JOIN labels AS rate ON rate.doc_name = 'rate_codes.json' AND rate.code = ratecodeid
