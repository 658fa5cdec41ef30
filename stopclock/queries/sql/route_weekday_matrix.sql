-- uses: timetable_clean
SELECT route_short_name, sum(COLUMNS('.*day$'))::BIGINT AS "\0"
FROM (SELECT DISTINCT trip_id, route_short_name, COLUMNS('day$') FROM timetable_clean)
WHERE route_short_name IS NOT NULL
GROUP BY route_short_name
