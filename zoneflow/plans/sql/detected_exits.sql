-- EXIT events: the first ping outside a zone after a visit, with the visit's dwell.
WITH v AS ({visit_rows})
SELECT event_time, vehicle_id, route_id, zone_id, zone_name, 'EXIT' AS event_type,
       latitude, longitude,
       CAST(floor((epoch_us(event_time) - epoch_us(visit_start)) / 1000000) AS BIGINT) AS dwell_seconds
FROM v WHERE change = 'exited'
