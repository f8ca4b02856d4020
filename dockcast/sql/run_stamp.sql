-- Forecast and comparison stamps of each logged run time.
SELECT time, date_trunc('minute', time) AS stamp, date_trunc('minute', time + INTERVAL 1 MINUTE) AS compare_stamp
FROM (SELECT DISTINCT time FROM forecast_log)
