-- Accepted stations, positions filled in from the last feed element that has one, and the stations only the feed knows.
WITH sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
accepted AS (SELECT * FROM sheet WHERE station_id IN (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1)),
pages AS (
  SELECT DISTINCT ON (fetched_at, first_row) fetched_at, first_row, json_extract(body, '$.rentBikeStatus.row') AS arr
  FROM feed_pages WHERE json_valid(body)
),
elems AS (
  SELECT fetched_at, first_row, i, json_extract(arr, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM pages WHERE json_type(arr) = 'ARRAY')
),
placed AS (
  SELECT *, json_extract_string(e, '$.stationId') AS station_id, json_extract_string(e, '$.stationName') AS name,
         TRY_CAST(json_extract_string(e, '$.stationLatitude') AS DOUBLE) AS lat, TRY_CAST(json_extract_string(e, '$.stationLongitude') AS DOUBLE) AS lon
  FROM elems
),
last AS (
  SELECT DISTINCT ON (station_id) station_id, lat, lon, name FROM placed
  WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0)
  ORDER BY station_id, fetched_at DESC, first_row DESC, i DESC
)
SELECT a.station_id,
       CASE WHEN l.lat IS NOT NULL AND (station_lat IS NULL OR station_lon IS NULL OR (station_lat = 0 AND station_lon = 0)) THEN l.lat ELSE station_lat END AS station_lat,
       CASE WHEN l.lat IS NOT NULL AND (station_lat IS NULL OR station_lon IS NULL OR (station_lat = 0 AND station_lon = 0)) THEN l.lon ELSE station_lon END AS station_lon,
       station_name, mt1, cs2, sc4, ac5, sw8, ct1
FROM accepted a LEFT JOIN last l USING (station_id)
UNION ALL
SELECT station_id, lat, lon, name, NULL, NULL, NULL, NULL, NULL, NULL
FROM last WHERE station_id NOT IN (SELECT station_id FROM sheet)
