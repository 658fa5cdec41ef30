-- uses: observed
SELECT route_short_name, count(*) AS observations, avg(delay_minutes) AS mean_delay, avg(is_delayed) AS late_share
FROM observed
WHERE route_short_name IS NOT NULL
GROUP BY route_short_name
HAVING observations >= 3
