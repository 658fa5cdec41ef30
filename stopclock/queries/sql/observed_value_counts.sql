-- uses: observed
SELECT column_name, value, count(*) AS row_count, count(*) / (SELECT count(*) FROM observed) AS share
FROM (
    SELECT is_delayed::VARCHAR AS is_delayed, current_status_name, occupancy_label, is_rainy::VARCHAR AS is_rainy
    FROM observed
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
