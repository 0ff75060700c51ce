-- Per zone and UTC day: vehicles, visits, overstays, greatest density and traffic.
WITH figures AS (
  SELECT zone_id, event_time AS t, vehicle_id, 0 AS visits, 0 AS alerts, 0 AS peak, 0 AS arrivals, 0 AS departures
  FROM ({ping_zone_pairs})
  UNION ALL SELECT zone_id, event_time, NULL, 1, 0, 0, 0, 0 FROM ({detected_enters})
  UNION ALL SELECT zone_id, event_time, NULL, 0, 1, 0, 0, 0 FROM ({detected_alerts})
  UNION ALL SELECT zone_id, window_end - INTERVAL 5 MINUTE, NULL, 0, 0, vehicle_count, 0, 0 FROM ({zone_density})
  UNION ALL SELECT to_zone_id, transition_time, NULL, 0, 0, 0, 1, 0 FROM ({detected_transitions})
  UNION ALL SELECT from_zone_id, transition_time, NULL, 0, 0, 0, 0, 1 FROM ({detected_transitions})
)
SELECT zone_id, strftime(t AT TIME ZONE 'UTC', '%Y%m%d') AS day, any_value(zone_name) AS zone_name,
       count(DISTINCT vehicle_id) AS vehicles, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(alerts) AS BIGINT) AS alerts,
       CAST(max(peak) AS BIGINT) AS peak_vehicles, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(departures) AS BIGINT) AS departures
FROM figures JOIN zones USING (zone_id) GROUP BY zone_id, day
