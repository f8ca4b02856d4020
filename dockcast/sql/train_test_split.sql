-- Seeded hash split of the distinct station keys.
SELECT station_id, (CAST(('0x' || substr(md5('42:' || station_id), 1, 8)) AS UBIGINT) % 100) < 30 AS is_test
FROM (SELECT DISTINCT station_id FROM stations WHERE station_id IS NOT NULL)
