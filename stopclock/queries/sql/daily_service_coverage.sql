-- uses: service_day_delays, service_exceptions
WITH dates AS (
    SELECT unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM service_day_delays
), candidates AS (
    SELECT trip_id, route_id, service_id, start_date, end_date, flags,
           unnest((SELECT list(service_date) FROM dates)) AS service_date
    FROM (
        SELECT DISTINCT trip_id, route_id, service_id, start_date, end_date,
               [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags
        FROM timetable_clean
    )
), exceptions AS (
    SELECT service_id, exception_date AS service_date, max(exception_type) AS exception_type
    FROM service_exceptions
    WHERE exception_type IN (1, 2)
    GROUP BY ALL
)
SELECT service_date, route_id, count(*) AS scheduled_trips, count(seen) AS observed_trips,
       count(seen) / count(*) AS coverage
FROM candidates
LEFT JOIN exceptions USING (service_id, service_date)
LEFT JOIN (SELECT DISTINCT service_date, trip_id, true AS seen FROM service_day_delays) USING (service_date, trip_id)
WHERE coalesce(exception_type = 1, flags[isodow(service_date)] = 1 AND service_date BETWEEN start_date AND end_date)
GROUP BY service_date, route_id
