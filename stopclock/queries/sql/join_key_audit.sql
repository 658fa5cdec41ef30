WITH keys(table_name, a, b) AS (
    SELECT 'routes', route_id, '' FROM routes
    UNION ALL SELECT 'trips', trip_id, '' FROM trips
    UNION ALL SELECT 'stops', stop_id, '' FROM stops
    UNION ALL SELECT 'calendar', service_id, '' FROM calendar
    UNION ALL SELECT 'calendar_dates', service_id, exception_date FROM calendar_dates
    UNION ALL SELECT 'stop_times', trip_id, stop_sequence FROM stop_times
    UNION ALL SELECT 'weather_daily', obs_date::VARCHAR, '' FROM weather_daily
    UNION ALL SELECT 'vehicle_positions', trip_id, current_stop_sequence::VARCHAR FROM vehicle_positions
), numbered AS (
    SELECT table_name, if(a IS NULL OR b IS NULL, 0, row_number() OVER (PARTITION BY table_name, a, b)) AS nth FROM keys
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (nth = 0) AS null_key_rows,
       count(*) FILTER (nth = 1) AS distinct_keys, count(*) FILTER (nth = 2) AS repeated_keys,
       count(*) FILTER (nth > 1) AS surplus_rows, max(nth) AS max_rows_per_key, max(nth) <= 1 AS is_unique
FROM numbered
GROUP BY table_name
