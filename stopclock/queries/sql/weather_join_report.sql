-- uses: weather_timetable
SELECT (SELECT count(*) FROM station_days) AS weather_days,
       (SELECT count(*) FROM station_days WHERE is_rainy = 1) AS rainy_days,
       (SELECT count(*) FROM timetable_clean) AS rows_before,
       count(*) AS rows_after,
       count(*) - count(COLUMNS('^(start_date|wx_date|prcp|tmax|tmin|temp_range)$')) AS "null_\0",
       count(*) FILTER (is_rainy = 1) AS rainy_rows, count(*) FILTER (is_rainy = 0) AS dry_rows,
       avg(prcp) AS mean_prcp, max(prcp) AS max_prcp, avg(tmax) AS mean_tmax, min(tmin) AS min_tmin,
       max(tmax) AS max_tmax, avg(temp_range) AS mean_temp_range, max(temp_range) AS max_temp_range
FROM weather_timetable
