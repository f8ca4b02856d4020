-- Distinct minute slots of the 30-minute selection at 2026-03-21 18:04 (minutes 0 and 30, four days back).
SELECT slot, CAST(row_number() OVER (ORDER BY slot) AS INTEGER) AS pos
FROM (
  SELECT DISTINCT date_trunc('minute', date) AS slot
  FROM snapshots
  WHERE date BETWEEN TIMESTAMP '2026-03-17 18:04:00' AND TIMESTAMP '2026-03-21 18:04:00'
    AND minute(date) IN (0, 30)
)
