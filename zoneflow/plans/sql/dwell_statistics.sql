-- Length of visits per zone, from stored exits.
SELECT zone_id, count(*) AS visits, avg(dwell_seconds) AS mean_seconds,
       quantile_disc(dwell_seconds, 0.5) AS median_seconds, quantile_disc(dwell_seconds, 0.95) AS p95_seconds,
       max(dwell_seconds) AS max_seconds
FROM zone_event_log WHERE event_type = 'EXIT' AND dwell_seconds IS NOT NULL GROUP BY zone_id
