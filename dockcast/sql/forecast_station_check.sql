-- Every logged forecast, flagged when its station is on the sheet.
SELECT station_id, horizon_min, result, time,
       coalesce(station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL), false) AS known
FROM forecast_log
