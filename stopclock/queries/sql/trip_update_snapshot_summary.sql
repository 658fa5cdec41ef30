-- uses: trip_updates_ingest
SELECT snapshot_id, feed_time, trip_updates, count(r.snapshot_id) AS stop_updates,
       count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
       count(arrival_delay) AS with_arrival_delay, count(departure_delay) AS with_departure_delay,
       avg(arrival_delay) AS mean_delay, median(arrival_delay::DOUBLE) AS median_delay,
       min(arrival_delay) AS min_delay, max(arrival_delay) AS max_delay,
       count(*) FILTER (arrival_delay > 0) AS late, count(*) FILTER (arrival_delay = 0) AS on_time,
       count(*) FILTER (arrival_delay < 0) AS early
FROM (
    SELECT DISTINCT snapshot_id, make_timestamp(1000000 * coalesce(header.timestamp, 0)) AS feed_time,
           coalesce(len([e FOR e IN entity IF e.trip_update IS NOT NULL]), 0) AS trip_updates
    FROM trip_update_feed
)
LEFT JOIN trip_updates_ingest r USING (snapshot_id)
GROUP BY ALL
