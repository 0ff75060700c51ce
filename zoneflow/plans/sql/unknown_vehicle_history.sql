-- Stored zone events of the shared unknown vehicle, in time order.
SELECT event_time, vehicle_id, zone_name, event_type, dwell_seconds
FROM zone_event_log WHERE vehicle_id = 'unknown' ORDER BY event_time
