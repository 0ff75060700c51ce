-- The latest ping of every vehicle, its zones and the earliest start of its open visits.
WITH last AS (
  SELECT * FROM ({usable_pings}) JOIN (SELECT topic_partition, record_offset, zone_ids FROM ({ping_zone_tags}))
    USING (topic_partition, record_offset)
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, topic_partition DESC, record_offset DESC) = 1
), c AS ({zone_changes})
SELECT l.vehicle_id, l.route_id, l.event_time, l.latitude, l.longitude, l.zone_ids, min(c.visit_start) AS inside_since
FROM last l LEFT JOIN c ON c.topic_partition = l.topic_partition AND c.record_offset = l.record_offset AND c.change <> 'exited'
GROUP BY ALL
