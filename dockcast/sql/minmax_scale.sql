-- Per-position min-max scaling fitted on training stations, applied unclipped to all.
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
train AS (
  SELECT station_id,
         list_concat([coalesce(mt1, 0)::DOUBLE, coalesce(cs2, 0)::DOUBLE, coalesce(sc4, 0)::DOUBLE, coalesce(ac5, 0)::DOUBLE, coalesce(sw8, 0)::DOUBLE, coalesce(ct1, 0)::DOUBLE], list_transform(history[1:len(history) - 1], lambda x: x::DOUBLE)) AS features,
         history[len(history)]::DOUBLE AS label,
         (CAST(('0x' || substr(md5('42:' || station_id), 1, 8)) AS UBIGINT) % 100) < 30 AS is_test
  FROM hist JOIN accepted USING (station_id)
),
cells AS (
  SELECT station_id, is_test, label, unnest(features) AS x, unnest(range(1, len(features) + 1)) AS pos FROM train
),
stats AS (SELECT pos, min(x) AS lo, max(x) AS hi FROM cells WHERE NOT is_test GROUP BY pos),
scaled AS (
  SELECT c.station_id, c.is_test, c.label,
         list(CASE WHEN s.hi = s.lo THEN c.x - s.lo ELSE (c.x - s.lo) / (s.hi - s.lo) END ORDER BY c.pos) AS scaled
  FROM cells c JOIN stats s USING (pos)
  GROUP BY c.station_id, c.is_test, c.label
)
SELECT station_id, is_test, scaled, label FROM scaled
