-- Static features joined to the 30-minute slot histories.
WITH sel AS (
  SELECT id, station_id, date, parking_bike_tot_cnt, date_trunc('minute', date) AS slot
  FROM snapshots
  WHERE date BETWEEN TIMESTAMP '2026-03-17 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00'
    AND minute(date) IN (0, 30)
),
axis AS (SELECT slot, row_number() OVER (ORDER BY slot) AS pos FROM (SELECT DISTINCT slot FROM sel)),
sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
accepted AS (
  SELECT * FROM sheet
  WHERE station_id IN (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1)
),
dd AS (
  SELECT station_id, slot, parking_bike_tot_cnt AS c FROM sel
  QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY id) = 1
),
st AS (SELECT DISTINCT station_id FROM dd WHERE station_id IN (SELECT station_id FROM accepted)),
hist AS (
  SELECT st.station_id, list(CAST(coalesce(dd.c, 0) AS INTEGER) ORDER BY axis.pos) AS history
  FROM st CROSS JOIN axis
  LEFT JOIN dd ON dd.station_id = st.station_id AND dd.slot = axis.slot
  GROUP BY st.station_id
),
attached AS (
  SELECT h.station_id, a.mt1, a.cs2, a.sc4, a.ac5, a.sw8, a.ct1, h.history
  FROM hist h JOIN accepted a USING (station_id)
)
SELECT * FROM attached
