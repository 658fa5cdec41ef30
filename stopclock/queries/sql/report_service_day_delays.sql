-- uses: report_clock_delays
SELECT *,
       epoch(timezone('America/Los_Angeles', service_date + INTERVAL 12 HOUR))::BIGINT - 43200 + arrival_sec
           AS scheduled_timestamp,
       vehicle_timestamp - scheduled_timestamp AS delay_seconds,
       round(delay_seconds / 60, 2) AS delay_minutes,
       if(delay_seconds > 300, 1, 0) AS is_delayed
FROM (
    SELECT * EXCLUDE (delay_minutes, is_delayed),
           coalesce(
               try_strptime(regexp_extract(start_date, '^\d{8}$'), '%Y%m%d')::DATE,
               timezone('America/Los_Angeles', to_timestamp(vehicle_timestamp - arrival_sec + 43200))::DATE
           ) AS service_date
    FROM report_clock_delays
    WHERE vehicle_timestamp IS NOT NULL AND arrival_sec IS NOT NULL
)
