-- Four days up to 2026-03-21 18:04 at minutes 0 and 30 (18:04 rounds to 0, 18:34 to 30).
SELECT * FROM snapshots
WHERE date BETWEEN TIMESTAMP '2026-03-17 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00'
  AND minute(date) IN (0, 30)
