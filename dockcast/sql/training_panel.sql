-- Each counted reading of an accepted station with the readings nearest before eight moments, if within five minutes of them.
WITH sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
slots AS (
  SELECT arg_min(struct_pack(station_id := station_id, date := date, bikes := parking_bike_tot_cnt), id) AS r
  FROM snapshots GROUP BY station_id, date_trunc('minute', date)
),
r AS (
  SELECT r.* FROM slots
  WHERE r.bikes IS NOT NULL AND r.station_id IN (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1)
),
moments AS (
  SELECT r.*, m AS minutes, date + to_minutes(m + 5) AS latest
  FROM r, unnest([-30, -60, -120, -1440, -10080, 30, 60, 120]) AS u(m)
),
near AS (
  SELECT m.station_id, m.date, m.minutes, CASE WHEN r.date >= m.latest - INTERVAL 10 MINUTE THEN r.bikes END AS bikes
  FROM moments m ASOF LEFT JOIN r ON m.station_id = r.station_id AND m.latest >= r.date
),
wide AS (
  SELECT station_id, date,
         max(bikes) FILTER (minutes = -30) AS b30, max(bikes) FILTER (minutes = -60) AS b60, max(bikes) FILTER (minutes = -120) AS b120,
         max(bikes) FILTER (minutes = -1440) AS b1d, max(bikes) FILTER (minutes = -10080) AS b7d,
         max(bikes) FILTER (minutes = 30) AS a30, max(bikes) FILTER (minutes = 60) AS a60, max(bikes) FILTER (minutes = 120) AS a120
  FROM near GROUP BY ALL
),
weather AS (SELECT date, arg_min(struct_pack(main := main, temp := temp), id) AS w FROM weather_obs GROUP BY date)
SELECT r.station_id, r.date, r.bikes, b30 AS before_30, b60 AS before_60, b120 AS before_120, b1d AS before_1d, b7d AS before_7d,
       w.main AS main, w.temp AS temp, a30 AS ahead_30, a60 AS ahead_60, a120 AS ahead_120
FROM r JOIN wide USING (station_id, date) ASOF LEFT JOIN weather ON r.date >= weather.date
