-- uses: timetable_clean
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY amount DESC, route_short_name))::INT AS place,
       route_short_name, amount
FROM (
    SELECT route_short_name, count(DISTINCT stop_id) AS stops, count(DISTINCT trip_id) AS trips
    FROM timetable_clean
    WHERE route_short_name IS NOT NULL
    GROUP BY route_short_name
) UNPIVOT (amount FOR ranking IN (stops, trips))
QUALIFY place <= 20
