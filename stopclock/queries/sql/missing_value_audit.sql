-- uses: flat_timetable
SELECT column_name, count(*) - count(cell) AS null_count, round_even(10000 * null_count / count(*), 0) / 100 AS null_pct
FROM flat_timetable UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
HAVING null_count > 0
