-- uses: reports, visits
SELECT v.*, r.snapshot_id, r.snapshot_ts, r.feed_ts, r.vehicle_id, r.vehicle_timestamp, r.start_date,
       r.current_status_name, r.occupancy_label, r.latitude, r.longitude, r.speed_mph,
       (((r.vehicle_timestamp::HUGEINT - 25200) % 86400 + 86400) % 86400)::BIGINT AS vehicle_ts_sod,
       vehicle_ts_sod - arrival_sec AS actual_delay_seconds,
       round(actual_delay_seconds / 60, 2) AS delay_minutes,
       if(delay_minutes > 5, 1, 0) AS is_delayed
FROM reports r
JOIN visits v ON r.trip_id = v.trip_id AND r.current_stop_sequence = v.stop_sequence
