-- uses: trip_updates_ingest, service_day_delays
SELECT route_id, count(arrival_delay) AS published_updates, avg((arrival_delay = 0)::INT) AS published_zero_share,
       avg((arrival_delay > 300)::INT) AS published_late_share, avg(arrival_delay) AS published_mean_sec,
       count(delay_seconds) AS measured_visits, avg(is_delayed) AS measured_late_share,
       avg(delay_seconds) AS measured_mean_sec, measured_late_share - published_late_share AS late_share_gap
FROM (
    SELECT route_id, arrival_delay FROM trip_updates_ingest WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL
    UNION ALL BY NAME
    SELECT route_id, delay_seconds, is_delayed FROM service_day_delays
)
GROUP BY route_id
