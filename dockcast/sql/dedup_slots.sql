-- Lowest id per station and minute slot, over all snapshots.
SELECT id, rack_tot_cnt, parking_bike_tot_cnt, shared, station_id, date,
       date_trunc('minute', date) AS slot
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('minute', date) ORDER BY id) = 1
