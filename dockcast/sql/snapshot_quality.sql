-- Daily volume, stations, null measures, re-polls, unknown stations and off-grid readings.
SELECT CAST(date AS DATE) AS local_day,
       count(*) AS row_count,
       count(DISTINCT station_id) AS stations,
       count(*) FILTER (WHERE rack_tot_cnt IS NULL OR parking_bike_tot_cnt IS NULL OR shared IS NULL) AS null_rows,
       count(*) - count(DISTINCT (station_id, date_trunc('minute', date))) AS repoll_rows,
       count(*) FILTER (WHERE station_id IS NULL
                        OR station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE minute(date) % 10 <> 0) AS offgrid_rows
FROM snapshots
GROUP BY 1
