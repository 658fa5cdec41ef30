-- uses: service_day_delays
SELECT * EXCLUDE (route_short_name, scheduled_timestamp)
FROM service_day_delays
