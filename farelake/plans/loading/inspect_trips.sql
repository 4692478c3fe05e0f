WITH counted AS (
    SELECT
        source_month,
        count(*) AS row_count,
        {
            'type': any_value(typeof(COLUMNS(* EXCLUDE (row_id, source_month)))),
            'values': count(COLUMNS(* EXCLUDE (row_id, source_month))),
            'nans': count(CASE WHEN COLUMNS(* EXCLUDE (row_id, source_month))::VARCHAR IN ('nan', '-nan') THEN 1 END)
        }
    FROM raw_trips
    GROUP BY source_month
)
SELECT
    source_month,
    column_name,
    CASE profile.type
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        ELSE lower(profile.type)
    END AS data_type,
    column_name IN $trip_column_names AS kept,
    row_count,
    profile.values - if(profile.type = 'DOUBLE', profile.nans, 0) AS non_null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (source_month, row_count)) INTO NAME column_name VALUE profile)
