-- The ten most recent detected alerts.
SELECT * FROM ({detected_alerts})
ORDER BY event_time DESC, vehicle_id, zone_id, dwell_seconds DESC
LIMIT 10
