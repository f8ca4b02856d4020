-- Readings of stations on the sheet.
SELECT * FROM snapshots
WHERE station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
