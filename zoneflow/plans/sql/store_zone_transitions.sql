-- Stored transitions with their UTC day key.
SELECT *, strftime(timezone('UTC', transition_time), '%Y%m%d') AS day FROM zone_transition_log
