-- uses: timetable_clean
SELECT (row_number() OVER (ORDER BY count(DISTINCT trip_id) DESC, t.stop_id))::INT AS place, t.stop_id,
       if(stop_name NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), stop_name, t.stop_id) AS label,
       count(DISTINCT trip_id) AS trips
FROM timetable_clean t
LEFT JOIN stops s ON t.stop_id = s.stop_id
WHERE t.stop_id IS NOT NULL
GROUP BY t.stop_id, stop_name
QUALIFY place <= 20
