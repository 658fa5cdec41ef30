-- uses: labelled_timetable
SELECT * REPLACE (
           coalesce(t.route_short_name, 'UNKNOWN') AS route_short_name,
           coalesce(occupancy_label, 'UNKNOWN') AS occupancy_label,
           coalesce(current_status_name, 'UNKNOWN') AS current_status_name
       ),
       timezone('America/Los_Angeles', if(
           regexp_matches(delay_snapshot_ts, ':.*(Z|[+-]\d\d(:?\d\d)?)$'),
           try_cast(delay_snapshot_ts AS TIMESTAMPTZ),
           timezone('UTC', try_cast(delay_snapshot_ts AS TIMESTAMP))
       ))::DATE AS observation_date_local,
       arrival_sec // 3600 AS hour_of_day,
       if(arrival_sec // 3600 IN (6, 7, 8, 9, 16, 17, 18, 19), 1, 0) AS is_rush_hour,
       if(saturday = 1 OR sunday = 1, 1, 0) AS is_weekend,
       stop_sequence / nullif(trip_length, 0) AS stop_position_pct
FROM labelled_timetable t
LEFT JOIN (
    SELECT route_short_name AS name, count(DISTINCT stop_id) AS route_stop_count FROM labelled_timetable GROUP BY name
) ON t.route_short_name = name
JOIN (SELECT trip_id, max(stop_sequence) AS trip_length FROM labelled_timetable GROUP BY trip_id) USING (trip_id)
WHERE delay_minutes IS NOT NULL
