SELECT location_key, borough, zone_name
FROM $zone_csv_fields
QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY record_no DESC) = 1
