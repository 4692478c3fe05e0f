-- The last record of each all-digit id.
SELECT try_cast(location_key AS BIGINT) AS location_id, borough, zone_name
FROM $zone_csv_fields
WHERE regexp_full_match(location_key, '[0-9]+') AND try_cast(location_key AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY try_cast(location_key AS BIGINT) ORDER BY record_no DESC) = 1
