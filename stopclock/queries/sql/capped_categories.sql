-- uses: strict_feature_matrix
WITH cells AS (
    SELECT column_name, cell
    FROM strict_feature_matrix UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        stop_id, route_id, service_id, trip_headsign, route_short_name, route_long_name, occupancy_label,
        current_status_name
    ))
), modes AS (
    SELECT column_name, cell AS most_frequent
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
), ranked AS (
    SELECT column_name, coalesce(cell, most_frequent) AS filled, count(*) AS n,
           least(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, filled), 50)::INT AS slot
    FROM cells
    JOIN modes USING (column_name)
    GROUP BY column_name, filled
)
SELECT column_name, slot, if(slot < 50, min(filled), NULL) AS category, sum(n)::BIGINT AS row_count,
       count(*) AS distinct_values
FROM ranked
GROUP BY column_name, slot
