-- uses: training_rows
SELECT source_trip_id, source_sequence,
       coalesce(COLUMNS(* EXCLUDE (source_trip_id, source_sequence, is_delayed))::DOUBLE, 0) AS "\0", is_delayed
FROM (
    SELECT trip_id AS source_trip_id, stop_sequence AS source_sequence, hour_of_day, is_rush_hour, is_weekend,
           route_stop_count, stop_position_pct, tmax, prcp, is_rainy, temp_range, stop_sequence, direction_id,
           speed_mph, is_delayed
    FROM training_rows
)
