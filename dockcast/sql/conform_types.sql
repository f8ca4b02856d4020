-- Per poll and count field: elements, absent, empty text, non-integer text and bare numbers.
WITH pages AS (SELECT DISTINCT ON (fetched_at, first_row) fetched_at, first_row, body FROM feed_pages),
parsed AS (
  SELECT fetched_at, first_row,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.rentBikeStatus.row')) = 'ARRAY'
              THEN json_extract(body, '$.rentBikeStatus.row') END AS arr
  FROM pages
),
elems AS (
  SELECT fetched_at, json_extract(arr, '$[' || i || ']') AS e
  FROM (SELECT fetched_at, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM parsed WHERE arr IS NOT NULL)
),
vals AS (
  SELECT fetched_at, f AS field, json_type(json_extract(e, '$.' || f)) AS kind, json_extract_string(e, '$.' || f) AS txt
  FROM elems, (VALUES ('rackTotCnt'), ('parkingBikeTotCnt'), ('shared')) AS fields(f)
)
SELECT fetched_at, field, count(*) AS elements,
       count(*) FILTER (WHERE kind IS NULL OR kind = 'NULL') AS absent,
       count(*) FILTER (WHERE kind = 'VARCHAR' AND trim(txt) = '') AS empty,
       count(*) FILTER (WHERE kind = 'VARCHAR' AND trim(txt) <> '' AND NOT regexp_full_match(txt, '[+-]?[0-9]+')) AS failed,
       count(*) FILTER (WHERE kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS bare
FROM vals GROUP BY fetched_at, field
