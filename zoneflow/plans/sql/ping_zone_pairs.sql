-- Each usable ping with each zone containing it.
WITH d AS ({ping_zone_distances})
SELECT d.topic_partition, d.record_offset, d.zone_id, z.zone_name, p.vehicle_id, p.route_id, p.event_time
FROM d JOIN zones z USING (zone_id)
JOIN ({usable_pings}) p USING (topic_partition, record_offset)
WHERE d.inside
