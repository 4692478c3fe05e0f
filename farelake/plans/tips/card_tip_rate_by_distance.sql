SELECT
    borough,
    list_max(list_filter([0, 1, 2, 5, 10, 20], lambda miles: miles <= trip_distance)) AS from_miles,
    count(*) AS trips,
    avg(tip_amount) AS avg_tip,
    sum(tip_amount) / sum(total_amount - tip_amount) AS tip_rate
FROM $trips_with_borough
WHERE payment_type = 1 AND trip_distance > 0 AND tip_amount >= 0 AND total_amount > tip_amount
GROUP BY 1, 2
