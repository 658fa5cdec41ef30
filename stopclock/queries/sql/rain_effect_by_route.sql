-- uses: service_day_delays, station_days
SELECT route_id,
       count(*) FILTER (is_rainy = 1) AS rainy_observations, count(*) FILTER (is_rainy = 0) AS dry_observations,
       avg(delay_minutes) FILTER (is_rainy = 1) AS rainy_mean_delay,
       avg(delay_minutes) FILTER (is_rainy = 0) AS dry_mean_delay,
       avg(is_delayed) FILTER (is_rainy = 1) AS rainy_late_share,
       avg(is_delayed) FILTER (is_rainy = 0) AS dry_late_share,
       if(rainy_observations >= 3 AND dry_observations >= 3, rainy_mean_delay - dry_mean_delay, NULL)
           AS rain_effect_minutes
FROM service_day_delays
JOIN station_days ON service_date = wx_date
WHERE prcp IS NOT NULL
GROUP BY route_id
