-- Haversine distance from every usable ping to every zone centre.
WITH pings AS ({usable_pings}),
pairs AS (
  SELECT p.topic_partition, p.record_offset, z.zone_id, p.vehicle_id, p.event_time, z.radius_m,
         2 * 6371000.0 * asin(sqrt(least(1.0,
           pow(sin(radians(z.lat - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(z.lat)) * pow(sin(radians(z.lon - p.longitude) / 2), 2)
         ))) AS distance_m
  FROM pings p CROSS JOIN zones z
)
SELECT topic_partition, record_offset, zone_id, vehicle_id, event_time, distance_m,
       distance_m <= radius_m AS inside
FROM pairs
