-- Cells outside every zone where vehicles stand for at least two minutes.
WITH p AS (
  SELECT vehicle_id, event_time, topic_partition, record_offset, latitude, longitude,
         CASE WHEN len(zone_ids) = 0 THEN {'lat': CAST(floor(latitude * 500) AS BIGINT), 'lon': CAST(floor(longitude * 500) AS BIGINT)} END AS cell
  FROM ({usable_pings}) JOIN (SELECT topic_partition, record_offset, zone_ids FROM ({ping_zone_tags})) USING (topic_partition, record_offset)
  WHERE vehicle_id <> 'unknown'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, topic_partition, record_offset)
         - row_number() OVER (PARTITION BY vehicle_id, cell ORDER BY event_time, topic_partition, record_offset) AS run
  FROM p
), s AS (
  SELECT vehicle_id, cell, epoch_us(max(event_time)) - epoch_us(min(event_time)) AS lasted, count(*) AS n, sum(latitude) AS lat, sum(longitude) AS lon
  FROM r WHERE cell IS NOT NULL GROUP BY vehicle_id, cell, run
)
SELECT cell.lat AS cell_lat, cell.lon AS cell_lon, count(*) AS stays, count(DISTINCT vehicle_id) AS vehicles,
       CAST(sum(lasted // 1000000) AS BIGINT) AS standing_seconds, sum(lat) / sum(n) AS latitude, sum(lon) / sum(n) AS longitude
FROM s WHERE lasted >= 120000000 GROUP BY cell
