-- uses: stop_delays
WITH per_route AS (
    SELECT route_short_name, count(vehicle_id) AS n_vehicles, avg(delay_minutes) AS mean_delay,
           median(delay_minutes) AS median_delay, avg(is_delayed) AS late_share
    FROM stop_delays
    WHERE route_short_name IS NOT NULL
    GROUP BY route_short_name
    HAVING n_vehicles >= 3 AND mean_delay IS NOT NULL
)
SELECT 'latest' AS ranking, (row_number() OVER (ORDER BY round(mean_delay, 9) DESC, route_short_name))::INT AS place, *
FROM per_route QUALIFY place <= 5
UNION ALL
SELECT 'earliest', (row_number() OVER (ORDER BY round(mean_delay, 9), route_short_name))::INT AS place, *
FROM per_route QUALIFY place <= 5
