-- uses: reports
SELECT coalesce(local_day, 'ALL') AS period, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes, count(DISTINCT stop_id) AS stops
FROM (SELECT *, timezone('America/Los_Angeles', to_timestamp(feed_ts))::DATE::VARCHAR AS local_day FROM reports)
GROUP BY ROLLUP (local_day)
