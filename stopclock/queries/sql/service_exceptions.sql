SELECT service_id,
       try_strptime(regexp_extract(exception_date, '^\d{8}$'), '%Y%m%d')::DATE AS exception_date,
       try_cast(regexp_extract(exception_type, '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS SMALLINT) AS exception_type
FROM calendar_dates
