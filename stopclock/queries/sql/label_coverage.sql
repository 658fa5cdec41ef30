-- uses: modeling_dataset
SELECT (SELECT count(*) FROM labelled_timetable) AS total_rows,
       count(*) AS observed_rows,
       count(*) FILTER (is_delayed = 1) AS late_rows,
       100 * count(*) / (SELECT greatest(count(*), 1) FROM labelled_timetable) AS coverage_pct,
       coalesce(100 * avg(is_delayed), 0) AS late_pct,
       (SELECT count(DISTINCT trip_id) FROM labelled_timetable) AS total_trips,
       count(DISTINCT trip_id) AS observed_trips,
       count(DISTINCT route_short_name) AS observed_routes,
       count(DISTINCT stop_id) AS observed_stops,
       min(observation_date_local) AS first_date,
       max(observation_date_local) AS last_date
FROM modeling_dataset
