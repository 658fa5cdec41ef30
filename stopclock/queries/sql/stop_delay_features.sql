-- uses: observed
SELECT stop_id, avg(greatest(delay_minutes, 0)) AS mean_late_minutes,
       max(greatest(delay_minutes, 0)) AS max_late_minutes, avg(is_delayed) AS late_rate, count(*) AS observations,
       avg(speed_mph) AS mean_speed
FROM observed
WHERE stop_id IS NOT NULL
GROUP BY stop_id
HAVING observations >= 2
