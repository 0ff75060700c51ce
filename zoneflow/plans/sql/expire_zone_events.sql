-- Stored zone events kept by the seven-day retention as of 2026-03-12 00:00 UTC.
SELECT * FROM zone_event_log WHERE event_time > TIMESTAMPTZ '2026-03-05 00:00:00+00'
