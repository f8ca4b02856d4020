-- Forecasts aged 29-35, 58-65 and 118-128 minutes at 2026-03-21 18:04, per horizon.
SELECT * FROM forecast_log
WHERE (horizon_min = 30 AND time BETWEEN TIMESTAMP '2026-03-21 17:29:00' AND TIMESTAMP '2026-03-21 17:35:00')
   OR (horizon_min = 60 AND time BETWEEN TIMESTAMP '2026-03-21 16:59:00' AND TIMESTAMP '2026-03-21 17:06:00')
   OR (horizon_min = 120 AND time BETWEEN TIMESTAMP '2026-03-21 15:56:00' AND TIMESTAMP '2026-03-21 16:06:00')
