WITH slots AS (
    SELECT station_id, date_trunc('minute', date) AS slot, arg_min(struct_pack(c := parking_bike_tot_cnt, date := date), id) AS r
    FROM snapshots GROUP BY ALL
), changes AS (
    SELECT r.date AS date, r.c - lag(r.c) OVER (PARTITION BY station_id ORDER BY slot) AS change FROM slots WHERE r.c IS NOT NULL
), weather AS (
    SELECT date, arg_min(main, id) AS main FROM weather_obs GROUP BY date
)
SELECT weather.main, hour(changes.date)::INT AS hour_of_day, count(*) AS changes,
       sum(greatest(-change, 0))::BIGINT AS taken, sum(greatest(change, 0))::BIGINT AS returned,
       sum(greatest(-change, 0)) / count(*) AS taken_per_change
FROM changes ASOF LEFT JOIN weather ON changes.date >= weather.date
WHERE change IS NOT NULL GROUP BY ALL
