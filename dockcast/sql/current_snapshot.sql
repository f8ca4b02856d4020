-- Readings of the six minutes up to 2026-03-21 18:04.
SELECT * FROM snapshots
WHERE date BETWEEN TIMESTAMP '2026-03-21 17:58:00' AND TIMESTAMP '2026-03-21 18:04:00'
