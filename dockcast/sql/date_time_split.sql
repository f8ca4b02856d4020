-- Calendar date and HH:mm:ss.SSSSSS time of day of each weather observation.
SELECT id, CAST(date AS DATE) AS date_only, strftime(date, '%H:%M:%S.%f') AS time_only FROM weather_obs
