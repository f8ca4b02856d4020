-- Slot histories of the 30-, 60- and 120-minute selections at 2026-03-21 18:04.
WITH sel AS (
  SELECT 30 AS horizon_min, id, station_id, parking_bike_tot_cnt, date_trunc('minute', date) AS slot FROM snapshots
  WHERE date BETWEEN TIMESTAMP '2026-03-17 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00' AND minute(date) IN (0, 30)
  UNION ALL
  SELECT 60, id, station_id, parking_bike_tot_cnt, date_trunc('minute', date) FROM snapshots
  WHERE date BETWEEN TIMESTAMP '2026-03-14 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00' AND minute(date) = 0
  UNION ALL
  SELECT 120, id, station_id, parking_bike_tot_cnt, date_trunc('minute', date) FROM snapshots
  WHERE date BETWEEN TIMESTAMP '2026-03-14 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00'
    AND minute(date) = 0 AND hour(date) % 2 = 0
),
axis AS (
  SELECT horizon_min, slot, row_number() OVER (PARTITION BY horizon_min ORDER BY slot) AS pos
  FROM (SELECT DISTINCT horizon_min, slot FROM sel)
),
sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
accepted AS (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1),
dd AS (
  SELECT horizon_min, station_id, slot, parking_bike_tot_cnt AS c FROM sel
  QUALIFY row_number() OVER (PARTITION BY horizon_min, station_id, slot ORDER BY id) = 1
),
st AS (SELECT DISTINCT horizon_min, station_id FROM dd WHERE station_id IN (SELECT station_id FROM accepted))
SELECT CAST(st.horizon_min AS INTEGER) AS horizon_min, st.station_id,
       list(CAST(coalesce(dd.c, 0) AS INTEGER) ORDER BY axis.pos) AS history
FROM st JOIN axis ON axis.horizon_min = st.horizon_min
LEFT JOIN dd ON dd.horizon_min = st.horizon_min AND dd.station_id = st.station_id AND dd.slot = axis.slot
GROUP BY st.horizon_min, st.station_id
