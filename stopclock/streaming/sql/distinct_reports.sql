SELECT vehicle_id, vehicle_timestamp, snapshot_id, trip_id, route_id, current_stop_sequence, stop_id, latitude,
       longitude, speed_mph
FROM vehicle_positions
WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, vehicle_timestamp
    ORDER BY snapshot_id, trip_id NULLS LAST, current_stop_sequence NULLS LAST,
             route_id NULLS FIRST, stop_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
             speed_mph NULLS FIRST
) = 1
