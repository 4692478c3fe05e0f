SELECT
    borough,
    count(*) AS trips,
    count(*) FILTER (set_aside) AS quarantined_trips,
    avg(tip_amount) AS avg_tip_all,
    avg(tip_amount) FILTER (NOT set_aside) AS avg_tip_accepted,
    avg_tip_accepted - avg_tip_all AS shift
FROM (SELECT *, row_id IN (SELECT row_id FROM $quarantine_implausible_trips) AS set_aside FROM $trips_with_borough)
GROUP BY borough
