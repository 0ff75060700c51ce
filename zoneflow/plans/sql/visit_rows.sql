-- Zone change rows with the triggering ping's attributes, visit number and start.
WITH pings AS ({usable_pings}), tags AS ({ping_zone_tags}),
stepped AS (
  SELECT t.*, p.latitude, p.longitude,
         COALESCE(lag(t.zone_ids) OVER w, []::VARCHAR[]) AS prev_ids
  FROM tags t JOIN pings p USING (topic_partition, record_offset)
  WINDOW w AS (PARTITION BY t.vehicle_id ORDER BY t.event_time, t.topic_partition, t.record_offset)
),
rows AS (
  SELECT topic_partition, record_offset, vehicle_id, route_id, event_time, latitude, longitude, zone_id,
         CASE WHEN NOT list_contains(prev_ids, zone_id) THEN 'entered'
              WHEN NOT list_contains(zone_ids, zone_id) THEN 'exited' ELSE 'stayed' END AS change
  FROM (SELECT *, unnest(list_distinct(list_concat(prev_ids, zone_ids))) AS zone_id FROM stepped)
)
SELECT r.*, z.zone_name,
       sum(CASE WHEN change = 'entered' THEN 1 ELSE 0 END) OVER v AS visit_no,
       max(CASE WHEN change = 'entered' THEN event_time END) OVER v AS visit_start
FROM rows r JOIN zones z USING (zone_id)
WINDOW v AS (PARTITION BY vehicle_id, zone_id ORDER BY event_time, topic_partition, record_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
