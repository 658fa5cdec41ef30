-- uses: flat_timetable, services, service_exceptions
WITH typed AS (
    SELECT trip_id, stop_id, route_id, service_id, trip_headsign, route_short_name, route_long_name,
           try_cast(regexp_extract(
               COLUMNS('^(stop_sequence|.*_type|timepoint|direction_id|bikes_allowed|wheelchair_accessible)$'),
               '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS SMALLINT)::INT AS "\0",
           try_cast(string_split(regexp_extract(COLUMNS('.*_time$'), '^ *(\d{1,3}:\d{1,3}:\d{1,3}) *$', 1), ':')
               AS INT[]) AS "\0"
    FROM flat_timetable
), exceptions AS (
    SELECT service_id, count(*) FILTER (exception_type = 1) AS added, count(*) FILTER (exception_type = 2) AS removed
    FROM service_exceptions
    GROUP BY service_id
)
SELECT trip_id, stop_id, stop_sequence, pickup_type, drop_off_type, timepoint, route_id, service_id, trip_headsign,
       direction_id, bikes_allowed, wheelchair_accessible, route_short_name, route_long_name, route_type,
       3600 * arrival_time[1] + 60 * arrival_time[2] + arrival_time[3] AS arrival_sec,
       3600 * departure_time[1] + 60 * departure_time[2] + departure_time[3] AS departure_sec,
       coalesce(COLUMNS('.*day$'), 0) AS "\0",
       start_date, end_date,
       coalesce(added, 0) AS exception_added_count,
       coalesce(removed, 0) AS exception_removed_count,
       if(added > 0 OR removed > 0, 1, 0) AS has_exception
FROM typed
LEFT JOIN services USING (service_id)
LEFT JOIN exceptions USING (service_id)
