-- Brute force: every trip against every other on its route.
WITH paid AS (
    SELECT *, row_number() OVER () AS trip_no
    FROM (SELECT DISTINCT * EXCLUDE (row_id, source_month, file_path) FROM stored_trips WHERE total_amount > 0)
), counted AS (
    SELECT pulocationid, a.trip_no, count(*) - 1 AS partners
    FROM paid AS a
    JOIN paid AS b USING (pulocationid, dolocationid)
    WHERE abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 300000000
    GROUP BY ALL
)
SELECT
    pulocationid,
    count(*) AS trips,
    count(*) FILTER (partners > 0) AS trips_with_partner,
    (sum(partners) // 2)::BIGINT AS partner_pairs
FROM counted
GROUP BY ALL
