-- The twenty most recent stored density rows over all zones.
SELECT * FROM zone_density_log ORDER BY window_end DESC, zone_id, vehicle_count DESC LIMIT 20
