-- uses: timetable_clean
SELECT (row_number() OVER (ORDER BY sum(last_stop) / count(*) DESC, route_short_name))::INT AS place, route_short_name,
       round_even(10 * sum(last_stop) / count(*), 0) / 10 AS avg_trip_length, count(*) AS trips
FROM (SELECT trip_id, route_short_name, max(stop_sequence) AS last_stop FROM timetable_clean GROUP BY ALL)
WHERE route_short_name IS NOT NULL AND last_stop IS NOT NULL
GROUP BY route_short_name
QUALIFY place <= 20
