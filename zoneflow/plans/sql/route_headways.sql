-- Each entry of a route's vehicle to a zone with the last earlier entry of another vehicle.
WITH e AS (
  SELECT DISTINCT zone_id, route_id, vehicle_id, event_time FROM zone_event_log
  WHERE event_type = 'ENTER' AND vehicle_id <> 'unknown' AND route_id <> ''
), p AS (
  SELECT e.*, max(struct_pack(t := o.event_time, v := o.vehicle_id)) AS o
  FROM e LEFT JOIN e o ON e.zone_id = o.zone_id AND e.route_id = o.route_id AND e.vehicle_id <> o.vehicle_id
    AND (o.event_time, o.vehicle_id) < (e.event_time, e.vehicle_id)
  GROUP BY ALL
)
SELECT zone_id, route_id, vehicle_id, event_time, o.v AS previous_vehicle_id,
       CAST(floor((epoch_us(event_time) - epoch_us(o.t)) / 1000000) AS BIGINT) AS headway_seconds
FROM p
