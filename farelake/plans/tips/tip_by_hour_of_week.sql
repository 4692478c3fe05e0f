SELECT
    borough,
    isodow(tpep_pickup_datetime)::INT AS iso_weekday,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    count(*) AS trips,
    avg(tip_amount) AS avg_tip,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS trip_share
FROM $trips_with_borough
GROUP BY 1, 2, 3
