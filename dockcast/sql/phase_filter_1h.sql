-- Seven days up to 2026-03-21 18:04 at minute 0.
SELECT * FROM snapshots
WHERE date BETWEEN TIMESTAMP '2026-03-14 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00'
  AND minute(date) = 0
