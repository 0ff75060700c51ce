-- Waits from each arrival to the next departure of every other route in the zone.
WITH e AS (
  SELECT DISTINCT zone_id, route_id, vehicle_id, event_time, event_type FROM zone_event_log WHERE route_id <> ''
), w AS (
  SELECT a.zone_id, a.route_id AS from_route_id, d.route_id AS to_route_id, a.vehicle_id, a.event_time,
         CAST(floor((epoch_us(min(d.event_time)) - epoch_us(a.event_time)) / 1000000) AS BIGINT) AS wait
  FROM e a JOIN e d ON a.zone_id = d.zone_id AND a.route_id <> d.route_id AND d.event_time >= a.event_time
  WHERE a.event_type = 'ENTER' AND d.event_type = 'EXIT'
  GROUP BY a.zone_id, a.route_id, d.route_id, a.vehicle_id, a.event_time
)
SELECT zone_id, from_route_id, to_route_id, count(*) AS transfers, quantile_disc(wait, 0.5) AS median_wait_seconds,
       quantile_disc(wait, 0.95) AS p95_wait_seconds
FROM w GROUP BY ALL
