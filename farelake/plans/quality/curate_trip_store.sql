WITH copies AS (
    SELECT *, min(row_id) OVER (
        PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
            pulocationid, dolocationid, payment_type, tip_amount, total_amount
    ) AS first_row_id
    FROM stored_trips
), ranked AS (
    SELECT
        *,
        (tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS ride,
        row_number() OVER (PARTITION BY ride, total_amount ORDER BY row_id) AS place
    FROM copies
    WHERE row_id = first_row_id
)
SELECT row_id, source_month, 'repeat' AS outcome, first_row_id AS related_row_id
FROM copies
WHERE row_id <> first_row_id
UNION ALL
SELECT
    trip.row_id,
    trip.source_month,
    CASE
        WHEN other.row_id IS NOT NULL THEN if(trip.total_amount < 0, 'reversal', 'cancelled')
        WHEN trip.row_id IN (SELECT row_id FROM $quarantine_implausible_trips) THEN 'implausible'
        ELSE 'kept'
    END,
    other.row_id
FROM ranked AS trip
LEFT JOIN (FROM ranked WHERE total_amount <> 0) AS other
    ON other.ride = trip.ride AND other.place = trip.place AND other.total_amount = -trip.total_amount
