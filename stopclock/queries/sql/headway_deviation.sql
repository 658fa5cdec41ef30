-- uses: visits
SELECT *, avg(headway_sec) OVER (PARTITION BY route_id) AS route_mean_headway_sec,
       headway_sec - route_mean_headway_sec AS deviation_sec
FROM (
    SELECT trip_id, stop_sequence, route_id, stop_id, service_id, arrival_sec,
           arrival_sec - lag(arrival_sec) OVER (
               PARTITION BY route_id, stop_id, service_id ORDER BY arrival_sec, trip_id, stop_sequence
           ) AS headway_sec
    FROM visits
    WHERE stop_id IS NOT NULL AND service_id IS NOT NULL AND arrival_sec IS NOT NULL
)
