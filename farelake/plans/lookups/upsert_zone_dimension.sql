SELECT
    coalesce(csv.location_id, kept.location_id) AS location_id,
    if(csv.location_id IS NULL, kept.borough, csv.borough) AS borough,
    if(csv.location_id IS NULL, kept.zone_name, csv.zone_name) AS zone_name,
    kept.borough AS old_borough,
    kept.zone_name AS old_zone_name,
    CASE
        WHEN kept.location_id IS NULL THEN 'inserted'
        WHEN csv.location_id IS NULL THEN 'retained'
        WHEN csv.borough IS DISTINCT FROM kept.borough THEN 'updated'
        WHEN csv.zone_name IS DISTINCT FROM kept.zone_name THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM taxi_zones AS kept
FULL JOIN $zones_in_csv AS csv ON csv.location_id = kept.location_id
