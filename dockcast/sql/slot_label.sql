-- Minute slot label and minute-cut time of each distinct reading time.
SELECT date, strftime(date, '%Y_%m_%d_%Hh%Mm') AS slot, date_trunc('minute', date) AS slot_time
FROM (SELECT DISTINCT date FROM snapshots)
