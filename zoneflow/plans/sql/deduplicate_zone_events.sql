-- Each stored event once, with its earliest processing time.
SELECT event_time, min(processing_time) AS processing_time, vehicle_id, route_id, zone_id, zone_name, event_type,
       latitude, longitude, dwell_seconds
FROM zone_event_log GROUP BY ALL
