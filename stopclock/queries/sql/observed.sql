-- uses: labelled_timetable
SELECT *
FROM labelled_timetable
WHERE delay_minutes IS NOT NULL
