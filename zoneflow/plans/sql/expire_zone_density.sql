-- Stored density rows kept by the seven-day retention as of 2026-03-12 00:00 UTC.
SELECT * FROM zone_density_log WHERE window_end > TIMESTAMPTZ '2026-03-05 00:00:00+00'
