-- Distance, readings and positioning jumps per vehicle and day.
WITH h AS MATERIALIZED ({position_history}), r AS (
  SELECT *, lag(event_time) OVER w AS t, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
  FROM h WHERE vehicle_id <> '' AND vehicle_id <> 'unknown'
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, topic_partition, record_offset)
), legs AS (
  SELECT *, (epoch_us(event_time) - epoch_us(t)) / 1000000 AS seconds,
         2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS metres
  FROM r
)
SELECT vehicle_id, day, count(*) AS readings, min(event_time) AS first_time, max(event_time) AS last_time,
       coalesce(sum(metres) FILTER (metres <= 40 * seconds), 0) AS distance_m, count(*) FILTER (metres > 40 * seconds) AS jumps
FROM legs GROUP BY ALL
