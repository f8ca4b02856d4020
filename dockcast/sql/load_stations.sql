-- Station dimension: keys whose sheet rows are all identical.
WITH sheet AS (SELECT DISTINCT * FROM stations WHERE station_id IS NOT NULL)
SELECT * FROM sheet
WHERE station_id IN (SELECT station_id FROM sheet GROUP BY station_id HAVING count(*) = 1)
