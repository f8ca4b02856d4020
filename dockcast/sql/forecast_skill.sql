WITH readings AS (
    SELECT station_id, date, arg_min(struct_pack(c := parking_bike_tot_cnt), id).c AS c FROM snapshots GROUP BY ALL
), issued AS (
    SELECT f.*, r.date AS naive_date, r.c AS naive, f.time + to_minutes(horizon_min) AS due
    FROM forecast_log f ASOF JOIN readings r ON f.station_id = r.station_id AND f.time >= r.date
), pairs AS (
    SELECT i.*, r.date AS actual_date, r.c AS actual
    FROM issued i ASOF JOIN readings r ON i.station_id = r.station_id AND i.due >= r.date
)
SELECT horizon_min, hour(time)::INT AS hour_of_day, count(*) AS pairs,
       avg(abs(result - actual)) AS forecast_mae, avg(abs(naive - actual)) AS naive_mae,
       1 - avg(abs(result - actual)) / nullif(avg(abs(naive - actual)), 0) AS skill
FROM pairs
WHERE naive_date >= time - INTERVAL 10 MINUTE AND actual_date >= due - INTERVAL 10 MINUTE AND naive IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL
