-- Each run's three horizons side by side per accepted station, with coordinates.
WITH sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL),
accepted AS (
  SELECT * FROM sheet
  WHERE station_id IN (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1)
)
SELECT a.station_id, a.station_lat, a.station_lon, f30.result AS thirty, f60.result AS one, f120.result AS two, f30.time
FROM forecast_log f30
JOIN forecast_log f60 ON f60.station_id = f30.station_id AND f60.time = f30.time AND f60.horizon_min = 60
JOIN forecast_log f120 ON f120.station_id = f30.station_id AND f120.time = f30.time AND f120.horizon_min = 120
JOIN accepted a ON a.station_id = f30.station_id
WHERE f30.horizon_min = 30
