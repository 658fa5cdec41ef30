SELECT * REPLACE (
    regexp_replace(trip_id, '^(\d+)\.0$', '\1') AS trip_id,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(speed_mph), NULL, speed_mph) AS speed_mph
)
FROM vehicle_positions
