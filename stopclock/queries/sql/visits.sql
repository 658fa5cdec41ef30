-- uses: timetable_clean
SELECT trip_id, stop_sequence, route_id, route_short_name, service_id, stop_id, arrival_sec, departure_sec
FROM timetable_clean
WHERE stop_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id, stop_sequence ORDER BY arrival_sec NULLS LAST, stop_id NULLS LAST, departure_sec NULLS FIRST
) = 1
