-- Minute, minute rounded to ten with halves up, and hour parity of each reading time.
SELECT date, CAST(minute(date) AS INTEGER) AS minute,
       CAST((minute(date) + 5) // 10 * 10 AS INTEGER) AS rounded,
       CAST(hour(date) % 2 AS INTEGER) AS parity
FROM (SELECT DISTINCT date FROM snapshots)
