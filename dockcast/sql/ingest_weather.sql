-- Weather observations from responses holding a main object, ids after the largest stored id.
WITH r AS (
  SELECT DISTINCT ON (fetched_at) fetched_at, body FROM weather_pages
),
good AS (SELECT * FROM r WHERE json_valid(body) AND json_type(json_extract(body, '$.main')) = 'OBJECT')
SELECT (SELECT max(id) FROM weather_obs) + row_number() OVER (ORDER BY fetched_at) AS id,
       date_trunc('second', fetched_at + INTERVAL 9 HOUR) AS date,
       json_extract_string(body, '$.weather[0].main') AS main,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temp,
       TRY_CAST(json_extract_string(body, '$.main.feels_like') AS DOUBLE) AS feels_like,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed
FROM good
