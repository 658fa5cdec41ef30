-- uses: weather_model_rows
WITH cells AS MATERIALIZED (
    SELECT id, feature, if(isinf(cell), 0, greatest(-1e6, least(1e6, cell))) AS cell
    FROM (
        SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (source_trip_id, source_sequence))::DOUBLE AS "\0"
        FROM weather_model_rows
    ) UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.cell, b.cell), 'NaN') AS correlation
FROM cells a
JOIN cells b USING (id)
GROUP BY ALL
