-- uses: timetable_clean, week_days
SELECT day_number, day_name, coalesce(sum(flag), 0)::BIGINT AS trip_runs
FROM week_days
LEFT JOIN (
    FROM (SELECT DISTINCT trip_id, COLUMNS('day$') FROM timetable_clean) UNPIVOT (flag FOR name IN (COLUMNS('day$')))
) ON lower(day_name) = name[:3]
GROUP BY day_number, day_name
