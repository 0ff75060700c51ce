-- Stored zone events with their UTC day key.
SELECT *, strftime(timezone('UTC', event_time), '%Y%m%d') AS day FROM zone_event_log
