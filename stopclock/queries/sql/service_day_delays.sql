-- uses: report_service_day_delays
SELECT service_date, trip_id, stop_sequence, route_id, route_short_name, stop_id, vehicle_id, vehicle_timestamp,
       scheduled_timestamp, delay_seconds, delay_minutes, is_delayed
FROM report_service_day_delays
QUALIFY row_number() OVER (
    PARTITION BY service_date, trip_id, stop_sequence
    ORDER BY abs(delay_seconds) DESC, snapshot_id, vehicle_id NULLS LAST, vehicle_timestamp
) = 1
