SELECT service_id,
       coalesce(try_cast(regexp_extract(COLUMNS('.*day$'), '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS SMALLINT), 0)::INT
           AS "\0",
       try_strptime(regexp_extract(COLUMNS('.*_date$'), '^\d{8}$'), '%Y%m%d')::DATE AS "\0"
FROM calendar
