-- Row and null counts per column of the station sheet and the snapshot table.
SELECT 'stations' AS table_name, column_name, (SELECT count(*) FROM stations) AS row_count, nulls
FROM (
  SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS nulls FROM stations
  UNION ALL SELECT 'station_lat', count(*) FILTER (WHERE station_lat IS NULL) FROM stations
  UNION ALL SELECT 'station_lon', count(*) FILTER (WHERE station_lon IS NULL) FROM stations
  UNION ALL SELECT 'station_name', count(*) FILTER (WHERE station_name IS NULL) FROM stations
  UNION ALL SELECT 'mt1', count(*) FILTER (WHERE mt1 IS NULL) FROM stations
  UNION ALL SELECT 'cs2', count(*) FILTER (WHERE cs2 IS NULL) FROM stations
  UNION ALL SELECT 'sc4', count(*) FILTER (WHERE sc4 IS NULL) FROM stations
  UNION ALL SELECT 'ac5', count(*) FILTER (WHERE ac5 IS NULL) FROM stations
  UNION ALL SELECT 'sw8', count(*) FILTER (WHERE sw8 IS NULL) FROM stations
  UNION ALL SELECT 'ct1', count(*) FILTER (WHERE ct1 IS NULL) FROM stations
)
UNION ALL
SELECT 'snapshots', column_name, (SELECT count(*) FROM snapshots), nulls
FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM snapshots
  UNION ALL SELECT 'rack_tot_cnt', count(*) FILTER (WHERE rack_tot_cnt IS NULL) FROM snapshots
  UNION ALL SELECT 'parking_bike_tot_cnt', count(*) FILTER (WHERE parking_bike_tot_cnt IS NULL) FROM snapshots
  UNION ALL SELECT 'shared', count(*) FILTER (WHERE shared IS NULL) FROM snapshots
  UNION ALL SELECT 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM snapshots
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM snapshots
)
