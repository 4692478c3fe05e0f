-- Complete raw trips that began in their file's month or the month before.
SELECT *
FROM $complete_raw_trips
WHERE tpep_pickup_datetime >= source_month - INTERVAL 1 MONTH
    AND tpep_pickup_datetime < source_month + INTERVAL 1 MONTH
