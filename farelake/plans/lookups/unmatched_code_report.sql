WITH used(column_name, doc_name, code, source_month) AS (
    SELECT 'pulocationid', 'zones.json', pulocationid::DOUBLE, source_month FROM stored_trips
    UNION ALL SELECT 'dolocationid', 'zones.json', dolocationid, source_month FROM stored_trips
    UNION ALL SELECT 'payment_type', 'payment_types.json', payment_type, source_month FROM stored_trips
    UNION ALL SELECT 'ratecodeid', 'rate_codes.json', ratecodeid, source_month FROM stored_trips
)
SELECT column_name, code, count(*) AS trips, min(source_month) AS first_month, max(source_month) AS last_month
FROM used
ANTI JOIN $load_lookup_tables AS known USING (doc_name, code)
GROUP BY ALL
