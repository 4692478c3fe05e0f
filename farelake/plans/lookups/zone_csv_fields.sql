-- The first three fields of each non-empty record, unquoted.
SELECT record_no, fields[1] AS location_key, fields[2] AS borough, fields[3] AS zone_name
FROM (
    SELECT
        record_no,
        list_transform(
            regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM zone_csv_records
    WHERE record_text <> ''
)
