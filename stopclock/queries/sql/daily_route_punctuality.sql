-- uses: service_day_delays
SELECT service_date, route_id, count(*) AS observations, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (delay_seconds > 300) AS late, count(*) FILTER (delay_seconds < -300) AS early,
       observations - late - early AS on_time, on_time / observations AS on_time_share,
       avg(delay_minutes) AS mean_delay, median(delay_minutes) AS median_delay, max(delay_minutes) AS max_delay
FROM service_day_delays
GROUP BY service_date, route_id
