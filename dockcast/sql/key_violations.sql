-- Null, repeated and conflicting sheet keys; snapshot rows of keys not on the sheet.
WITH keyed AS (SELECT * FROM stations WHERE station_id IS NOT NULL),
rows_per AS (SELECT station_id, count(*) AS n FROM keyed GROUP BY station_id),
variants AS (SELECT station_id, count(*) AS n FROM (SELECT DISTINCT * FROM keyed) GROUP BY station_id)
SELECT 'null_key' AS kind, NULL::VARCHAR AS station_id, count(*) AS row_count
FROM stations WHERE station_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'duplicate_key', station_id, n FROM rows_per WHERE n > 1
UNION ALL SELECT 'conflicting_key', station_id, n FROM variants WHERE n > 1
UNION ALL
SELECT 'orphan', station_id, count(*) FROM snapshots
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM keyed)
GROUP BY station_id
UNION ALL
SELECT 'null_orphan', NULL, count(*) FROM snapshots WHERE station_id IS NULL HAVING count(*) > 0
