-- uses: service_day_delays, visits
SELECT a.route_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(*) AS passages,
       count(*) FILTER (a.is_delayed = 0 AND b.is_delayed = 1) AS turned_late,
       sum(b.delay_seconds - a.delay_seconds)::BIGINT AS total_gain_sec,
       avg(b.delay_seconds - a.delay_seconds) AS mean_gain_sec,
       median(b.delay_seconds - a.delay_seconds) AS median_gain_sec,
       row_number() OVER (PARTITION BY a.route_id ORDER BY total_gain_sec DESC, a.stop_id, b.stop_id)::INT AS place
FROM service_day_delays a
JOIN service_day_delays b ON a.service_date = b.service_date AND a.trip_id = b.trip_id
WHERE a.stop_id IS NOT NULL AND b.stop_id IS NOT NULL AND b.stop_sequence = (
    SELECT min(stop_sequence) FROM visits v WHERE v.trip_id = a.trip_id AND v.stop_sequence > a.stop_sequence
)
GROUP BY a.route_id, a.stop_id, b.stop_id
