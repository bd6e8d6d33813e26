SELECT * FROM forecast_results WHERE created_at >= TIMESTAMP '2026-09-04 00:00:00'
