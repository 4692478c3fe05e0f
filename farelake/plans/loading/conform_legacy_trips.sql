WITH trimmed AS (
    SELECT row_id, source_month, trim(COLUMNS(* EXCLUDE (row_id, source_month)), E' \t\r\n')
    FROM legacy_trips
), typed AS (
    SELECT
        row_id,
        source_month,
        try_cast(
            regexp_extract(
                regexp_replace(COLUMNS('^tpep_'), '^(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(\d\d)', '\1-\2-\3:\4:\5'),
                '^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?$'
            ) AS TIMESTAMP
        ),
        try_cast(
            regexp_extract(
                COLUMNS('count$|distance$|[^_]id$|type$|amount$'),
                '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$'
            ) AS DOUBLE
        )
    FROM trimmed
)
SELECT * REPLACE (
    try_cast(trunc(pulocationid) AS INT) AS pulocationid,
    try_cast(trunc(dolocationid) AS INT) AS dolocationid,
    try_cast(trunc(payment_type) AS BIGINT) AS payment_type
)
FROM typed
