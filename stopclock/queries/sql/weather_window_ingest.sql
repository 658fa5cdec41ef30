-- uses: modeling_dataset
WITH lists AS (
    SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS results FROM weather_responses
), entries AS (
    SELECT response_id, generate_subscripts(results, 1) AS place, unnest(results) AS entry FROM lists
), counted AS (
    SELECT response_id, place, entry ->> 'datatype' AS datatype, try_cast(entry ->> 'value' AS DOUBLE) AS amount,
           try_cast(regexp_extract(entry ->> 'date', '^\d{4}-\d\d-\d\d') AS DATE) AS entry_day
    FROM entries
    WHERE json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT entry_day AS observation_date_local,
       first(amount ORDER BY response_id, place) FILTER (datatype = 'PRCP') AS prcp,
       first(amount ORDER BY response_id, place) FILTER (datatype = 'TMAX') AS tmax,
       first(amount ORDER BY response_id, place) FILTER (datatype = 'TMIN') AS tmin
FROM counted
WHERE datatype IN ('PRCP', 'TMAX', 'TMIN')
  AND entry_day >= (SELECT min(observation_date_local) FROM modeling_dataset)
  AND entry_day <= (SELECT max(observation_date_local) FROM modeling_dataset)
GROUP BY entry_day
