-- uses: timetable_clean
SELECT route_short_name, count(DISTINCT trip_id) AS trips, count(*) AS stop_visits
FROM timetable_clean
WHERE arrival_sec >= 86400 AND route_short_name IS NOT NULL
GROUP BY route_short_name
