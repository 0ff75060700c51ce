-- Distinct vehicles and sorted non-empty routes per zone and five-minute window.
WITH pairs AS ({ping_zone_pairs})
SELECT to_timestamp((floor(epoch_us(event_time) / 300000000) + 1) * 300) AS window_end,
       zone_id, any_value(zone_name) AS zone_name,
       count(DISTINCT vehicle_id) AS vehicle_count,
       COALESCE(list_sort(list(DISTINCT NULLIF(route_id, '')) FILTER (WHERE route_id <> '')), []::VARCHAR[]) AS route_ids
FROM pairs
GROUP BY 1, zone_id
