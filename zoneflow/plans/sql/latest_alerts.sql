-- The ten most recent stored alerts.
SELECT * FROM zone_event_log WHERE event_type = 'ALERT'
ORDER BY event_time DESC, processing_time DESC, vehicle_id, zone_id
LIMIT 10
