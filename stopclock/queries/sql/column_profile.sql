-- uses: labelled_timetable
SELECT column_name,
       CASE min(cell.sql_type) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(min(cell.sql_type)) END
           AS data_type,
       count(*) - count(cell.content) AS null_count,
       round_even(10000 * null_count / count(*), 0) / 100 AS null_pct,
       count(DISTINCT cell.content) AS distinct_count,
       distinct_count <= 1 AS is_constant
FROM (SELECT {'sql_type': typeof(COLUMNS(*)), 'content': COLUMNS(*)::VARCHAR} AS "\0" FROM labelled_timetable)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
