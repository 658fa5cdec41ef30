-- uses: vehicle_positions_ingest
SELECT *,
       if(
           regexp_matches(snapshot_ts, ':.*(Z|[+-]\d\d(:?\d\d)?)$'),
           timezone('UTC', try_cast(snapshot_ts AS TIMESTAMPTZ)),
           try_cast(snapshot_ts AS TIMESTAMP)
       )::DATE AS snapshot_date
FROM vehicle_positions_ingest
