-- Stored DWELL events per zone and UTC day.
SELECT zone_id, strftime(event_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS dwell_events
FROM zone_event_log WHERE event_type = 'DWELL' GROUP BY ALL
