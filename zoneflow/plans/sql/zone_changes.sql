-- Per vehicle ping and zone: entered, exited or stayed, with the visit start.
WITH tags AS ({ping_zone_tags}),
stepped AS (
  SELECT *, COALESCE(lag(zone_ids) OVER w, []::VARCHAR[]) AS prev_ids
  FROM tags WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, topic_partition, record_offset)
),
rows AS (
  SELECT topic_partition, record_offset, vehicle_id, route_id, event_time, zone_id,
         CASE WHEN NOT list_contains(prev_ids, zone_id) THEN 'entered'
              WHEN NOT list_contains(zone_ids, zone_id) THEN 'exited' ELSE 'stayed' END AS change
  FROM (SELECT *, unnest(list_distinct(list_concat(prev_ids, zone_ids))) AS zone_id FROM stepped)
)
SELECT topic_partition, record_offset, vehicle_id, event_time, zone_id, change,
       max(CASE WHEN change = 'entered' THEN event_time END) OVER v AS visit_start
FROM rows
WINDOW v AS (PARTITION BY vehicle_id, zone_id ORDER BY event_time, topic_partition, record_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
