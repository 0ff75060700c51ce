-- Every usable ping with the sorted ids of the zones containing it.
WITH pings AS ({usable_pings}), d AS ({ping_zone_distances})
SELECT p.topic_partition, p.record_offset, p.vehicle_id, p.route_id, p.event_time,
       COALESCE(list_sort(list(d.zone_id) FILTER (WHERE d.inside)), []::VARCHAR[]) AS zone_ids
FROM pings p LEFT JOIN d USING (topic_partition, record_offset)
GROUP BY ALL
