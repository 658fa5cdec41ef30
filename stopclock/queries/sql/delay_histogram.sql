-- uses: observed
WITH steps AS (
    SELECT round(delay_minutes * 100)::BIGINT AS step FROM observed
), starts AS (
    SELECT 'full' AS histogram, 200 AS width, unnest(range(min(step) - 100, max(step), 200)) AS low FROM steps
    UNION ALL
    SELECT 'zoom', 100, unnest(range(-2000, 2000, 100)) WHERE EXISTS (FROM steps)
), bins AS (
    SELECT *, (row_number() OVER in_order - 1)::INT AS bin_index, lead(low) OVER in_order IS NULL AS is_last
    FROM starts
    WINDOW in_order AS (PARTITION BY histogram ORDER BY low)
)
SELECT histogram, bin_index, low / 100 AS bin_start, (low + width) / 100 AS bin_end, count(step) AS observations
FROM bins
LEFT JOIN steps ON step >= low AND step < low + width + is_last::INT
GROUP BY histogram, bin_index, low, width
