-- uses: top_routes, busiest_stops, past_midnight_routes, trips_by_start_hour, trips_by_weekday
SELECT 'rows' AS section, 1 AS place, NULL::VARCHAR AS label, count(*) AS amount FROM timetable_clean
UNION ALL SELECT 'trips', 1, NULL, count(DISTINCT trip_id) FROM timetable_clean
UNION ALL SELECT 'routes', 1, NULL, count(DISTINCT route_id) FROM timetable_clean
UNION ALL SELECT 'stops', 1, NULL, count(DISTINCT stop_id) FROM timetable_clean
UNION ALL SELECT 'night_routes', 1, NULL, count(*) FROM past_midnight_routes
UNION ALL SELECT 'routes_by_' || ranking, place, route_short_name, amount FROM top_routes WHERE place <= 5
UNION ALL SELECT 'busiest_stops', place, label, trips FROM busiest_stops WHERE place <= 5
UNION ALL (
    SELECT 'past_midnight', (row_number() OVER (ORDER BY trips DESC, route_short_name))::INT AS place,
           route_short_name, trips
    FROM past_midnight_routes
    QUALIFY place <= 3
)
UNION ALL (
    SELECT 'peak_hour', 1, printf('%02d', start_hour), trips
    FROM trips_by_start_hour ORDER BY trips DESC, start_hour LIMIT 1
)
UNION ALL (
    SELECT 'busiest_day', 1, day_name, trip_runs FROM trips_by_weekday ORDER BY trip_runs DESC, day_number LIMIT 1
)
