-- Readings of the four days up to 2026-03-21 18:04, both ends inclusive.
SELECT * FROM snapshots
WHERE date BETWEEN TIMESTAMP '2026-03-17 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00'
