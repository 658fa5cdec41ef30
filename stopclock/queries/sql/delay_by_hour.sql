-- uses: observed
SELECT h::INT AS hour_of_day, count(delay_minutes) AS observations, avg(delay_minutes) AS mean_delay,
       median(delay_minutes) AS median_delay, stddev_samp(delay_minutes) / sqrt(count(*)) AS sem_delay
FROM range(24) hours(h)
LEFT JOIN observed ON h = least(arrival_sec // 3600, 23)
GROUP BY h
