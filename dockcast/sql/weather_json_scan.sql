-- One row per valid weather response, responses landed twice taken once.
SELECT fetched_at,
       json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.weather[0].main') AS main,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temp,
       TRY_CAST(json_extract_string(body, '$.main.feels_like') AS DOUBLE) AS feels_like,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract_string(body, '$.cod') AS INTEGER) AS cod
FROM (SELECT DISTINCT ON (fetched_at) fetched_at, body FROM weather_pages)
WHERE json_valid(body)
