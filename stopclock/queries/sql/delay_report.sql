-- uses: observed, delay_by_hour
SELECT (SELECT count(*) FROM labelled_timetable) AS total_rows,
       count(*) AS observed_rows,
       count(DISTINCT trip_id) AS observed_trips,
       count(DISTINCT route_short_name) AS observed_routes,
       count(*) FILTER (delay_minutes > 5) AS late_rows,
       count(*) FILTER (delay_minutes < -5) AS early_rows,
       count(*) FILTER (abs(delay_minutes) <= 5) AS on_time_rows,
       avg(delay_minutes) AS mean_delay, median(delay_minutes) AS median_delay,
       stddev_samp(delay_minutes) AS std_delay, max(delay_minutes) AS max_delay,
       first(route_short_name ORDER BY delay_minutes DESC, route_short_name NULLS LAST) AS worst_delay_route,
       (
           SELECT route_short_name FROM observed WHERE route_short_name IS NOT NULL GROUP BY route_short_name
           ORDER BY round(avg(delay_minutes), 9) DESC, route_short_name LIMIT 1
       ) AS most_delayed_route,
       (
           SELECT hour_of_day FROM delay_by_hour h WHERE observations > 0
           ORDER BY round(h.mean_delay, 9) DESC, hour_of_day LIMIT 1
       ) AS peak_delay_hour
FROM observed
