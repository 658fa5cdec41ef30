-- uses: observed
SELECT measure, weather_value,
       CASE WHEN delay_minutes > 5 THEN 'late' WHEN delay_minutes < -5 THEN 'early' ELSE 'on_time' END AS category,
       count(*) AS observations, avg(delay_minutes) AS mean_delay, min(delay_minutes) AS min_delay,
       max(delay_minutes) AS max_delay, count(DISTINCT weather_value) OVER (PARTITION BY measure) = 1 AS no_variance
FROM (SELECT delay_minutes, prcp, tmax::DOUBLE AS tmax FROM observed)
UNPIVOT (weather_value FOR measure IN (prcp, tmax))
GROUP BY measure, weather_value, category
