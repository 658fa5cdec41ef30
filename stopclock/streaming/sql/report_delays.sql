-- uses: report_clock_delays
SELECT snapshot_id, vehicle_id, trip_id, stop_sequence, route_id, stop_id, vehicle_timestamp, arrival_sec,
       actual_delay_seconds, delay_minutes, is_delayed
FROM report_clock_delays
