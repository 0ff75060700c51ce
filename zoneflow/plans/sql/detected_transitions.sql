-- Transitions: an entry whose vehicle's latest zone change before it was an exit
-- from a different zone (the smallest entered zone against the largest exited one).
WITH pings AS ({usable_pings}), tags AS ({ping_zone_tags}),
stepped AS (
  SELECT *, COALESCE(lag(zone_ids) OVER w, []::VARCHAR[]) AS prev_ids
  FROM tags WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, topic_partition, record_offset)
),
cp AS (
  SELECT *, list_filter(zone_ids, lambda x: NOT list_contains(prev_ids, x)) AS entered,
            list_filter(prev_ids, lambda x: NOT list_contains(zone_ids, x)) AS exited
  FROM stepped
),
moves AS (
  SELECT *, lag(CASE WHEN len(exited) > 0 THEN exited[-1] END) OVER w AS from_zone_id,
            lag(event_time) OVER w AS exit_time
  FROM cp WHERE len(entered) > 0 OR len(exited) > 0
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, topic_partition, record_offset)
)
SELECT m.event_time AS transition_time, m.vehicle_id, m.route_id,
       m.from_zone_id, f.zone_name AS from_zone_name, m.entered[1] AS to_zone_id,
       t.zone_name AS to_zone_name,
       CAST(floor((epoch_us(m.event_time) - epoch_us(m.exit_time)) / 1000000) AS BIGINT) AS travel_time_seconds
FROM moves m JOIN zones f ON f.zone_id = m.from_zone_id JOIN zones t ON t.zone_id = m.entered[1]
WHERE len(m.entered) > 0 AND m.from_zone_id IS NOT NULL AND m.from_zone_id <> m.entered[1]
