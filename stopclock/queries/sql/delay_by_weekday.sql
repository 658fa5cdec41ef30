-- uses: labelled_timetable, week_days
SELECT day_number, day_name, count(DISTINCT trip_id) AS scheduled_trips, count(delay_minutes) AS observations,
       avg(delay_minutes) AS mean_delay
FROM week_days
LEFT JOIN (
    FROM labelled_timetable UNPIVOT (flag FOR name IN (COLUMNS('day$'))) WHERE flag = 1
) ON lower(day_name) = name[:3]
GROUP BY day_number, day_name
