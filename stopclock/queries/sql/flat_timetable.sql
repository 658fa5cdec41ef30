-- uses: routes_text, trips_text, stop_times_text
SELECT s.*, t.* EXCLUDE (trip_id), r.* EXCLUDE (route_id)
FROM stop_times_text s
JOIN trips_text t ON s.trip_id = t.trip_id
JOIN routes_text r ON t.route_id = r.route_id
WHERE try_cast(r.route_type AS DOUBLE) = 3 AND NOT starts_with(r.route_id, 'School') AND r.route_id <> 'CTBUS'
