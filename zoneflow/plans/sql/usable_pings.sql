-- Usable pings of the position messages: valid JSON objects with both coordinates,
-- ids defaulted, event time from the reading (else the message time).
SELECT topic_partition, record_offset,
       COALESCE(NULLIF(json_extract_string(value, '$.vehicle_id'), ''), 'unknown') AS vehicle_id,
       COALESCE(json_extract_string(value, '$.route_id'), '') AS route_id,
       json_extract_string(value, '$.trip_id') AS trip_id,
       TRY_CAST(json_extract_string(value, '$.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(value, '$.longitude') AS DOUBLE) AS longitude,
       CASE WHEN ts IS NOT NULL AND ts <> 0 THEN to_timestamp(ts) ELSE message_time END AS event_time
FROM (
  SELECT *, TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.timestamp') AS DOUBLE)) AS BIGINT) AS ts
  FROM position_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
) m
WHERE json_extract_string(value, '$.latitude') IS NOT NULL
  AND json_extract_string(value, '$.longitude') IS NOT NULL
