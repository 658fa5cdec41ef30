-- uses: observed
SELECT place, occupancy_label, count(delay_minutes) AS observations, avg(delay_minutes) AS mean_delay,
       avg(is_delayed) AS late_share,
       if(observations > 1, min(delay_minutes), NULL) AS min_delay,
       if(observations > 1, median(delay_minutes), NULL) AS median_delay,
       if(observations > 1, max(delay_minutes), NULL) AS max_delay
FROM (VALUES (1, 'EMPTY'), (2, 'FEW_SEATS_AVAILABLE'), (3, 'FULL')) loads(place, occupancy_label)
LEFT JOIN observed USING (occupancy_label)
GROUP BY place, occupancy_label
