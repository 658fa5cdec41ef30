-- uses: reports, visits, timetable_clean
SELECT route_id, outcome, count(*) AS reports, count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS share
FROM (
    SELECT coalesce(r.route_id, 'UNKNOWN') AS route_id,
           CASE WHEN r.trip_id IS NULL THEN 'no_trip'
                WHEN r.current_stop_sequence IS NULL THEN 'no_sequence'
                WHEN r.trip_id NOT IN (SELECT trip_id FROM timetable_clean) THEN 'unknown_trip'
                WHEN v.trip_id IS NULL THEN 'unknown_sequence'
                WHEN r.vehicle_timestamp IS NULL THEN 'no_timestamp'
                WHEN v.arrival_sec IS NULL THEN 'no_scheduled_time'
                ELSE 'usable' END AS outcome
    FROM reports r
    LEFT JOIN visits v ON r.trip_id = v.trip_id AND r.current_stop_sequence = v.stop_sequence
)
GROUP BY route_id, outcome
