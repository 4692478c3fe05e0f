SELECT
    origin.borough AS pickup_borough,
    trip.borough AS dropoff_borough,
    count(*) AS trips,
    sum(total_amount) AS total_sum,
    avg(tip_amount) AS avg_tip,
    count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS origin_share
FROM $trips_with_borough AS trip
LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
GROUP BY 1, 2
