WITH entities AS (
    SELECT snapshot_id, snapshot_ts, coalesce(header.timestamp, 0) AS feed_ts, unnest(entity) AS e
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM trip_update_feed)
), predicted AS (
    SELECT *, e.trip_update AS u, unnest(e.trip_update.stop_time_update) AS s FROM entities
)
SELECT snapshot_id, snapshot_ts, feed_ts, e.id AS entity_id,
       nullif(u.trip.trip_id, '') AS trip_id,
       nullif(u.trip.route_id, '') AS route_id,
       coalesce(nullif(u.vehicle.label, ''), nullif(u.vehicle.id, '')) AS vehicle_id,
       nullif(s.stop_id, '') AS stop_id,
       nullif(s.stop_sequence, 0) AS stop_sequence,
       nullif(s.arrival.time, 0) AS arrival_time,
       if(s.arrival IS NULL, NULL, coalesce(s.arrival.delay, 0)) AS arrival_delay,
       nullif(s.departure.time, 0) AS departure_time,
       if(s.departure IS NULL, NULL, coalesce(s.departure.delay, 0)) AS departure_delay
FROM predicted
WHERE s IS NOT NULL
