-- uses: modeling_dataset
SELECT route_short_name, median(COLUMNS(* EXCLUDE (route_short_name))::DOUBLE) AS "\0"
FROM (
    SELECT route_short_name, route_stop_count, trip_length, stop_sequence, stop_position_pct, speed_mph, direction_id
    FROM modeling_dataset
)
GROUP BY route_short_name
