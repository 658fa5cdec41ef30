WITH records AS (
    SELECT snapshot_id, snapshot_ts, coalesce(header.timestamp, 0) AS feed_ts, unnest(entity).vehicle AS v
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM vehicle_feed)
)
SELECT snapshot_id, snapshot_ts, feed_ts,
       coalesce(nullif(v.vehicle.label, ''), nullif(v.vehicle.id, '')) AS vehicle_id,
       nullif(v.trip.trip_id, '') AS trip_id,
       nullif(v.trip.route_id, '') AS route_id,
       coalesce(v.trip.direction_id, 0) AS direction_id,
       nullif(v.trip.start_time, '') AS start_time,
       nullif(v.trip.start_date, '') AS start_date,
       coalesce(v.trip.schedule_relationship, 0) AS schedule_relationship,
       nullif(v.stop_id, '') AS stop_id,
       nullif(v.current_stop_sequence, 0) AS current_stop_sequence,
       coalesce(v.current_status, 2) AS current_status,
       CASE current_status WHEN 1 THEN 'INCOMING_AT' WHEN 2 THEN 'IN_TRANSIT_TO' WHEN 3 THEN 'STOPPED_AT'
            ELSE current_status::VARCHAR END AS current_status_name,
       coalesce(nullif(v.position.latitude, 'NaN'), 0) AS latitude,
       coalesce(nullif(v.position.longitude, 'NaN'), 0) AS longitude,
       nullif(nullif(v.position.bearing, 'NaN'), 0) AS bearing,
       round(coalesce(nullif(v.position.speed, 'NaN'), 0) * 2.23694, 2) AS speed_mph,
       coalesce(v.occupancy_status, 0) AS occupancy_status,
       CASE occupancy_status WHEN 0 THEN 'EMPTY' WHEN 1 THEN 'MANY_SEATS_AVAILABLE' WHEN 2 THEN 'FEW_SEATS_AVAILABLE'
            WHEN 3 THEN 'STANDING_ROOM_ONLY' WHEN 4 THEN 'CRUSHED_STANDING_ROOM_ONLY' WHEN 5 THEN 'FULL'
            WHEN 6 THEN 'NOT_ACCEPTING_PASSENGERS' ELSE occupancy_status::VARCHAR END AS occupancy_label,
       nullif(v.timestamp, 0) AS vehicle_timestamp
FROM records
WHERE v IS NOT NULL AND NOT contains(coalesce(vehicle_id, ''), 'schedBased')
