-- uses: training_rows
SELECT trip_id, stop_id, route_short_name, delay_minutes, is_delayed, observation_date_local, occupancy_label,
       current_status_name, hour_of_day, is_rush_hour, is_weekend, route_stop_count, trip_length, stop_position_pct,
       stop_sequence, direction_id, speed_mph
FROM training_rows
