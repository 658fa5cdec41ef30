-- uses: vehicle_positions_ingest
SELECT m.snapshot_id, feed_time, vehicles, count(r.snapshot_id) AS real_vehicles,
       vehicles - count(r.snapshot_id) AS schedule_based,
       count(DISTINCT route_id) AS routes, count(DISTINCT trip_id) AS trips, count(*) FILTER (speed_mph > 1) AS moving,
       avg(speed_mph) AS mean_speed_mph, max(speed_mph) AS max_speed_mph
FROM (
    SELECT DISTINCT snapshot_id, make_timestamp(1000000 * coalesce(header.timestamp, 0)) AS feed_time,
           coalesce(len([e FOR e IN entity IF e.vehicle IS NOT NULL]), 0) AS vehicles
    FROM vehicle_feed
) m
LEFT JOIN vehicle_positions_ingest r ON m.snapshot_id = r.snapshot_id
GROUP BY m.snapshot_id, feed_time, vehicles
