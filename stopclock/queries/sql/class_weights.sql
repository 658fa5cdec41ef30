-- uses: labelled_timetable, observed
SELECT population, is_delayed, count(*) AS row_count, count(*) / sum(count(*)) OVER classes AS share,
       avg(count(*)) OVER classes / count(*) AS weight,
       rank() OVER (PARTITION BY population ORDER BY count(*) DESC, is_delayed) = 1 AS is_majority,
       min(delay_minutes) AS min_delay, max(delay_minutes) AS max_delay
FROM (SELECT 'all' AS population, * FROM labelled_timetable UNION ALL SELECT 'observed', * FROM observed)
GROUP BY population, is_delayed
WINDOW classes AS (PARTITION BY population)
