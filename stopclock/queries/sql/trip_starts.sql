-- uses: timetable_clean
SELECT trip_id, route_short_name, service_id, direction_id, min(t.stop_sequence) AS stop_sequence,
       any_value(t.stop_id ORDER BY t.stop_sequence NULLS LAST, t.stop_id) AS stop_id,
       any_value(t.arrival_sec ORDER BY t.stop_sequence NULLS LAST, t.arrival_sec) AS arrival_sec,
       any_value(t.departure_sec ORDER BY t.stop_sequence NULLS LAST, t.departure_sec) AS departure_sec
FROM timetable_clean t
GROUP BY trip_id, route_short_name, service_id, direction_id
