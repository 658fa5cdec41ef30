-- uses: trip_starts
SELECT h::INT AS start_hour, count(trip_id) AS trips, h IN (7, 8, 9, 16, 17, 18) AS is_peak
FROM range(24) hours(h)
LEFT JOIN (SELECT * FROM trip_starts WHERE arrival_sec IS NOT NULL) ON h = least(arrival_sec // 3600, 23)
GROUP BY h
