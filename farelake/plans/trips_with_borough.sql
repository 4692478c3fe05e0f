-- Every stored trip with the borough in which it ended and its duration.
SELECT stored_trips.*, borough, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds
FROM stored_trips
LEFT JOIN taxi_zones ON location_id = dolocationid
