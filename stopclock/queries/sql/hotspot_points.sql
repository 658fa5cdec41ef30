-- uses: service_day_delays, timetable_clean
SELECT stop_id, stop_lat, stop_lon, mean_delay, trips_per_day
FROM (SELECT stop_id, avg(delay_minutes) AS mean_delay FROM service_day_delays GROUP BY stop_id)
JOIN (
    SELECT stop_id, sum(monday + tuesday + wednesday + thursday + friday + saturday + sunday) / 7 AS trips_per_day
    FROM (SELECT DISTINCT stop_id, trip_id, COLUMNS('day$') FROM timetable_clean)
    GROUP BY stop_id
) USING (stop_id)
JOIN stops USING (stop_id)
WHERE isfinite(stop_lat) AND isfinite(stop_lon)
