-- Brute force: every link, then every row that each row can reach.
WITH RECURSIVE links AS (
    SELECT a.row_id AS here, b.row_id AS there
    FROM stored_trips AS a
    JOIN stored_trips AS b USING (pulocationid, dolocationid, total_amount)
    WHERE a.row_id <> b.row_id
        AND abs(epoch(a.tpep_pickup_datetime - b.tpep_pickup_datetime)) <= 60
        AND abs(epoch(a.tpep_dropoff_datetime - b.tpep_dropoff_datetime)) <= 60
), reached(here, there) AS (
    FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON links.here = reached.there
)
SELECT here AS row_id, min(there) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
