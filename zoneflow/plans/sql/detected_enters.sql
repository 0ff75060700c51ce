-- ENTER events: the first ping of every visit.
WITH v AS ({visit_rows})
SELECT event_time, vehicle_id, route_id, zone_id, zone_name, 'ENTER' AS event_type,
       latitude, longitude, CAST(NULL AS BIGINT) AS dwell_seconds
FROM v WHERE change = 'entered'
