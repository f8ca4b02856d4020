-- Condition text to code with the default mapping Clear -> 1, Clouds -> 2.
SELECT id, main, CAST(CASE main WHEN 'Clear' THEN 1 WHEN 'Clouds' THEN 2 END AS INTEGER) AS code FROM weather_obs
