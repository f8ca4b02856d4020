-- Error of logged forecasts against actual counts per horizon, over the backfilled comparisons.
WITH runs AS (
  SELECT CAST(t AS TIMESTAMP) AS as_of
  FROM generate_series(TIMESTAMP '2026-03-20 02:14:00', TIMESTAMP '2026-03-21 23:54:00', INTERVAL 10 MINUTE) AS g(t)
),
sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
accepted AS (
  SELECT * FROM sheet
  WHERE station_id IN (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1)
),
cur AS (
  SELECT r.as_of, s.station_id, s.parking_bike_tot_cnt AS now FROM runs r
  JOIN snapshots s ON s.date BETWEEN r.as_of - INTERVAL 6 MINUTE AND r.as_of
),
m30 AS (
  SELECT r.as_of, f.station_id, f.result FROM runs r JOIN forecast_log f
  ON f.horizon_min = 30 AND f.time BETWEEN r.as_of - INTERVAL 35 MINUTE AND r.as_of - INTERVAL 29 MINUTE
),
m60 AS (
  SELECT r.as_of, f.station_id, f.result FROM runs r JOIN forecast_log f
  ON f.horizon_min = 60 AND f.time BETWEEN r.as_of - INTERVAL 65 MINUTE AND r.as_of - INTERVAL 58 MINUTE
),
m120 AS (
  SELECT r.as_of, f.station_id, f.result FROM runs r JOIN forecast_log f
  ON f.horizon_min = 120 AND f.time BETWEEN r.as_of - INTERVAL 128 MINUTE AND r.as_of - INTERVAL 118 MINUTE
),
backfill AS (
  SELECT c.station_id, a.station_lat, a.station_lon, c.now, m30.result AS thirty, m60.result AS one,
         m120.result AS two, date_trunc('minute', c.as_of + INTERVAL 1 MINUTE) AS time, c.as_of
  FROM cur c
  JOIN m30 USING (as_of, station_id) JOIN m60 USING (as_of, station_id) JOIN m120 USING (as_of, station_id)
  JOIN accepted a ON a.station_id = c.station_id
),
pairs AS (
  SELECT station_id, 'thirty' AS horizon, now::DOUBLE AS now, thirty::DOUBLE AS forecast FROM backfill WHERE now IS NOT NULL
  UNION ALL SELECT station_id, 'one', now, one FROM backfill WHERE now IS NOT NULL
  UNION ALL SELECT station_id, 'two', now, two FROM backfill WHERE now IS NOT NULL
)
SELECT horizon, count(*) AS pairs, avg((forecast - now) ^ 2) AS mse, sqrt(avg((forecast - now) ^ 2)) AS rmse,
       avg(abs(forecast - now)) AS mae,
       CASE WHEN var_pop(now) > 0 THEN 1 - avg((forecast - now) ^ 2) / var_pop(now) END AS r2
FROM pairs GROUP BY horizon
