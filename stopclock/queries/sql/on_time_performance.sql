-- uses: stop_delays
SELECT if(grouping(current_status_name) = 1, 'all', 'status') AS scope,
       coalesce(current_status_name, 'ALL') AS status,
       count(*) AS matched,
       count(*) FILTER (delay_minutes > 5) AS late,
       count(*) FILTER (delay_minutes < -5) AS early,
       matched - late - early AS on_time,
       matched - count(delay_minutes) AS unmeasured,
       100 * late / matched AS late_pct, 100 * early / matched AS early_pct, 100 * on_time / matched AS on_time_pct,
       avg(delay_minutes) AS mean_delay, median(delay_minutes) AS median_delay,
       min(delay_minutes) AS min_delay, max(delay_minutes) AS max_delay
FROM stop_delays
GROUP BY ROLLUP (current_status_name)
HAVING count(*) > 0 AND (grouping(current_status_name) = 1 OR current_status_name IS NOT NULL)
