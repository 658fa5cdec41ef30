-- uses: labelled_timetable, strict_feature_matrix
WITH cells AS (
    SELECT 'before' AS stage, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM labelled_timetable)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (is_delayed))))
    UNION ALL
    SELECT 'after', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM strict_feature_matrix)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (is_delayed))))
)
SELECT stage, feature, count(cell[2]) AS pairs,
       nullif(corr(try_cast(cell[2] AS DOUBLE), is_delayed[2]::DOUBLE), 'NaN') AS corr_with_target,
       abs(corr_with_target) AS abs_corr
FROM cells
WHERE cell[1] IN ('INTEGER', 'BIGINT', 'DOUBLE')
GROUP BY stage, feature
HAVING count(DISTINCT cell[2]) > 1
