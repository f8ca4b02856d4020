WITH slots AS (
    SELECT station_id, date_trunc('minute', date) AS slot,
           arg_min(struct_pack(c := parking_bike_tot_cnt, racks := rack_tot_cnt, date := date), id) AS r
    FROM snapshots GROUP BY ALL
), readings AS (
    SELECT station_id, slot, r.date AS date, r.c AS c, r.racks AS racks,
           row_number() OVER w AS n, lead(r.date) OVER w AS next
    FROM slots WHERE r.c IS NOT NULL AND r.racks IS NOT NULL
    WINDOW w AS (PARTITION BY station_id ORDER BY slot)
), states AS (
    SELECT *, 'empty' AS state FROM readings WHERE c = 0
    UNION ALL SELECT *, 'full' AS state FROM readings WHERE c >= racks
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY station_id, state ORDER BY slot) AS run FROM states
)
SELECT station_id, state, arg_min(date, slot) AS started, arg_max(struct_pack(d := next), slot).d AS ended, count(*) AS readings
FROM runs GROUP BY station_id, state, run
