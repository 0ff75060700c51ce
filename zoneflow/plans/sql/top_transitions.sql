-- Most frequent stored transitions by zone names.
SELECT from_zone_name, to_zone_name, count(*) AS cnt, avg(travel_time_seconds) AS avg_time
FROM zone_transition_log
GROUP BY from_zone_name, to_zone_name
ORDER BY cnt DESC, from_zone_name, to_zone_name
