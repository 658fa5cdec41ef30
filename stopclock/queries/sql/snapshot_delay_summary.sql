-- uses: report_clock_delays
SELECT s.snapshot_id, total_rows, dropped, count(d.snapshot_id) AS matched, count(*) FILTER (is_delayed = 1) AS delayed,
       100 * avg(is_delayed) AS late_pct, avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay,
       strftime(make_timestamp(1000000 * (min(vehicle_timestamp) - 25200)), '%Y-%m-%d %H:%M:%S') AS first_report_local
FROM (
    SELECT snapshot_id, count(*) AS total_rows,
           count(*) FILTER (trip_id IS NULL OR current_stop_sequence IS NULL) AS dropped
    FROM vehicle_positions
    GROUP BY snapshot_id
) s
LEFT JOIN report_clock_delays d ON s.snapshot_id = d.snapshot_id
GROUP BY s.snapshot_id, total_rows, dropped
