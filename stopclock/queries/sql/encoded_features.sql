-- uses: modeling_dataset
WITH numbers AS (
    SELECT trip_id, stop_sequence, is_delayed, route_short_name, occupancy_label, current_status_name,
           COLUMNS('^(hour_of_day|is_rush_hour|is_weekend|route_stop_count|trip_length|stop_position_pct)$')::DOUBLE
               AS "z_\0",
           COLUMNS('^(stop_sequence|direction_id|speed_mph)$')::DOUBLE AS "z_\0"
    FROM modeling_dataset
), filled AS (
    SELECT COLUMNS('^[^z]'), coalesce(COLUMNS('^z_.*'), median(COLUMNS('^z_.*')) OVER ()) AS "\0" FROM numbers
)
SELECT trip_id, stop_sequence, is_delayed,
       coalesce(
           (COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) OVER ()) / nullif(stddev_pop(COLUMNS('^z_.*')) OVER (), 0), 0
       ) AS "\0",
       (dense_rank() OVER (ORDER BY route_short_name) - 1)::INT AS route_slot,
       (dense_rank() OVER (ORDER BY occupancy_label) - 1)::INT AS occupancy_slot,
       (dense_rank() OVER (ORDER BY current_status_name) - 1)::INT AS status_slot,
       (
           SELECT 9 + count(DISTINCT route_short_name) + count(DISTINCT occupancy_label)
                    + count(DISTINCT current_status_name)
           FROM modeling_dataset
       )::INT AS width
FROM filled
