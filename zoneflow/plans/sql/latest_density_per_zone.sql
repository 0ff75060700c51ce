-- Every stored density row of each zone's latest window.
SELECT d.* FROM zone_density_log d
JOIN (SELECT zone_id, max(window_end) AS window_end FROM zone_density_log GROUP BY zone_id) m
USING (zone_id, window_end)
