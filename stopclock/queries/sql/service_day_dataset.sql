-- uses: report_service_day_delays, timetable_clean
SELECT trip_id, stop_id, coalesce(d.route_short_name, 'UNKNOWN') AS route_short_name, delay_minutes, is_delayed,
       service_date AS observation_date_local,
       coalesce(d.occupancy_label, 'UNKNOWN') AS occupancy_label,
       coalesce(d.current_status_name, 'UNKNOWN') AS current_status_name,
       arrival_sec // 3600 AS hour_of_day,
       if(arrival_sec // 3600 IN (6, 7, 8, 9, 16, 17, 18, 19), 1, 0) AS is_rush_hour,
       if(isodow(service_date) >= 6, 1, 0) AS is_weekend,
       route_stop_count, trip_length, stop_sequence / nullif(trip_length, 0) AS stop_position_pct,
       stop_sequence, direction_id, speed_mph
FROM report_service_day_delays d
JOIN (SELECT trip_id, direction_id, max(stop_sequence) AS trip_length FROM timetable_clean GROUP BY ALL) USING (trip_id)
LEFT JOIN (
    SELECT route_short_name AS name, count(DISTINCT stop_id) AS route_stop_count FROM timetable_clean GROUP BY name
) ON d.route_short_name = name
QUALIFY row_number() OVER (
    PARTITION BY service_date, trip_id, stop_sequence
    ORDER BY abs(delay_seconds) DESC, snapshot_id, vehicle_id NULLS LAST, vehicle_timestamp,
             snapshot_ts, d.current_status_name NULLS FIRST, d.occupancy_label NULLS FIRST, speed_mph NULLS FIRST
) = 1
