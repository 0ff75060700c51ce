-- Stored density rows with their UTC day key.
SELECT *, strftime(timezone('UTC', window_end), '%Y%m%d') AS day FROM zone_density_log
