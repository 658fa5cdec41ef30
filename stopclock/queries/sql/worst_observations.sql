-- uses: stop_delays
SELECT (row_number() OVER (ORDER BY delay_minutes DESC, trip_id, stop_sequence))::INT AS place,
       trip_id, stop_sequence, vehicle_id, route_short_name, current_status_name, occupancy_label, arrival_sec,
       delay_minutes, is_delayed, speed_mph, snapshot_ts
FROM stop_delays
WHERE delay_minutes IS NOT NULL
QUALIFY place <= 10
