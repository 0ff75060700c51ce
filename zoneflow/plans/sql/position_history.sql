-- Each usable reading once, with its first message and the number of its messages.
WITH m AS (
  SELECT m.message_time, topic_partition, record_offset, p.event_time, p.latitude, p.longitude,
         json_extract_string(value, '$.entity_id') AS entity_id, json_extract_string(value, '$.trip_id') AS trip_id,
         json_extract_string(value, '$.route_id') AS route_id, json_extract_string(value, '$.vehicle_id') AS vehicle_id,
         TRY_CAST(json_extract_string(value, '$.bearing') AS DOUBLE) AS bearing,
         TRY_CAST(json_extract_string(value, '$.current_status') AS INTEGER) AS current_status,
         json_extract_string(value, '$.stop_id') AS stop_id
  FROM position_messages m JOIN ({usable_pings}) p USING (topic_partition, record_offset)
)
SELECT topic_partition, record_offset, message_time, event_time, entity_id, trip_id, route_id, vehicle_id, latitude,
       longitude, bearing, current_status, stop_id, count(*) OVER r AS messages,
       strftime(event_time AT TIME ZONE 'UTC', '%Y%m%d') AS day
FROM m
WINDOW r AS (PARTITION BY event_time, entity_id, trip_id, route_id, vehicle_id, latitude, longitude, bearing, current_status, stop_id)
QUALIFY row_number() OVER (PARTITION BY event_time, entity_id, trip_id, route_id, vehicle_id, latitude, longitude, bearing,
  current_status, stop_id ORDER BY message_time, topic_partition, record_offset) = 1
