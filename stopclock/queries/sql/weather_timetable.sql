-- uses: timetable_clean, station_days
SELECT *
FROM timetable_clean
LEFT JOIN station_days ON start_date = wx_date
