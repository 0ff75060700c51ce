-- ALERT events: per visit, the first stayed or exited ping at least 180 s after entry.
WITH v AS ({visit_rows}),
c AS (
  SELECT *, CAST(floor((epoch_us(event_time) - epoch_us(visit_start)) / 1000000) AS BIGINT) AS dwell
  FROM v WHERE change IN ('stayed', 'exited')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, zone_id, visit_no
                               ORDER BY event_time, topic_partition, record_offset) AS rn
  FROM c WHERE dwell >= 180
)
SELECT event_time, vehicle_id, route_id, zone_id, zone_name, 'ALERT' AS event_type,
       latitude, longitude, dwell AS dwell_seconds
FROM ranked WHERE rn = 1
