-- uses: vehicle_positions_ingest, trip_updates_ingest
WITH labels(breakdown, snapshot_id, label) AS (
    SELECT 'status', snapshot_id, current_status_name FROM vehicle_positions_ingest
    UNION ALL SELECT 'occupancy', snapshot_id, occupancy_label FROM vehicle_positions_ingest
    UNION ALL SELECT 'vehicle_route', snapshot_id, route_id FROM vehicle_positions_ingest
    UNION ALL SELECT 'update_route', snapshot_id, route_id FROM trip_updates_ingest
)
SELECT breakdown, snapshot_id,
       (row_number() OVER (PARTITION BY breakdown, snapshot_id ORDER BY count(*) DESC, label))::INT AS place,
       label, count(*) AS row_count
FROM labels
WHERE label IS NOT NULL
GROUP BY breakdown, snapshot_id, label
QUALIFY place <= 5 OR breakdown NOT LIKE '%route'
