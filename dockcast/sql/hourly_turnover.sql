WITH slots AS (
    SELECT station_id, date_trunc('minute', date) AS slot, arg_min(struct_pack(c := parking_bike_tot_cnt), id).c AS c
    FROM snapshots GROUP BY ALL
), changes AS (
    SELECT station_id, slot, c - lag(c) OVER (PARTITION BY station_id ORDER BY slot) AS change FROM slots WHERE c IS NOT NULL
)
SELECT station_id, date_trunc('hour', slot)::TIMESTAMP AS local_hour,
       sum(greatest(-change, 0))::BIGINT AS taken, sum(greatest(change, 0))::BIGINT AS returned, count(*) AS changes
FROM changes WHERE change IS NOT NULL GROUP BY ALL
