WITH stored AS (
    SELECT folder, source_month FROM $file_manifest WHERE source_month IS NOT NULL
), calendar AS (
    SELECT
        folder,
        unnest(generate_series(
            make_date(year(min(source_month)), 1, 1), make_date(year(max(source_month)), 12, 1), INTERVAL 1 MONTH
        ))::DATE AS source_month
    FROM stored
    GROUP BY folder
)
SELECT
    folder,
    source_month,
    strftime(source_month, 'part_%Y_%m.parquet') AS out_name,
    row_number() OVER (PARTITION BY folder ORDER BY source_month DESC)::INT AS load_order
FROM (FROM calendar EXCEPT FROM stored)
