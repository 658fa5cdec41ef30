-- uses: report_service_day_delays
SELECT route_id, date_trunc('hour', make_timestamp(1000000 * vehicle_timestamp)) AS window_start, count(*) AS reports,
       count(*) FILTER (delay_seconds > 300) AS late, count(*) FILTER (delay_seconds < -300) AS early,
       count(*) FILTER (abs(delay_seconds) <= 300) AS on_time,
       avg(delay_seconds) AS mean_delay_sec, max(delay_seconds) AS max_delay_sec
FROM report_service_day_delays
GROUP BY route_id, window_start
