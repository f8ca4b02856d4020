-- Per poll: pages landed, pages that parse, their elements and distinct station ids.
WITH pages AS (SELECT DISTINCT ON (fetched_at, first_row) fetched_at, first_row, body FROM feed_pages),
parsed AS (
  SELECT fetched_at, first_row,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.rentBikeStatus.row')) = 'ARRAY'
              THEN json_extract(body, '$.rentBikeStatus.row') END AS arr
  FROM pages
),
elems AS (
  SELECT fetched_at, first_row, CAST(i + 1 AS INTEGER) AS pos, json_extract(arr, '$[' || i || ']') AS e
  FROM (SELECT fetched_at, first_row, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM parsed WHERE arr IS NOT NULL)
),
typed AS (
  SELECT fetched_at, first_row, pos, json_extract_string(e, '$.stationId') AS station_id,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.rackTotCnt'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.rackTotCnt') AS INTEGER) END AS rack_tot_cnt,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.parkingBikeTotCnt'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.parkingBikeTotCnt') AS INTEGER) END AS parking_bike_tot_cnt,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.shared'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.shared') AS INTEGER) END AS shared
  FROM elems
)
SELECT p.fetched_at, CAST(count(*) AS INTEGER) AS pages,
       CAST(count(arr) AS INTEGER) AS parsed_pages,
       CAST(coalesce(sum(json_array_length(arr)), 0) AS BIGINT) AS elements,
       (SELECT count(DISTINCT t.station_id) FROM typed t WHERE t.fetched_at = p.fetched_at) AS stations
FROM parsed p GROUP BY p.fetched_at
