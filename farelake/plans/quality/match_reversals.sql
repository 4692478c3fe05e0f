WITH ranked AS (
    SELECT
        row_id,
        total_amount,
        (tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS ride,
        row_number() OVER (PARTITION BY ride, total_amount ORDER BY row_id) AS place
    FROM stored_trips
)
SELECT reversal.row_id AS reversal_row_id, reversal.total_amount, charge.row_id AS charge_row_id
FROM ranked AS reversal
LEFT JOIN ranked AS charge
    ON charge.ride = reversal.ride AND charge.place = reversal.place AND charge.total_amount = -reversal.total_amount
WHERE reversal.total_amount < 0
