-- Stored zone events of the vehicle with the latest exit.
SELECT event_time, vehicle_id, zone_name, event_type, dwell_seconds
FROM zone_event_log
WHERE vehicle_id = (SELECT vehicle_id FROM zone_event_log WHERE event_type = 'EXIT'
                    ORDER BY event_time DESC, vehicle_id LIMIT 1)
ORDER BY event_time
