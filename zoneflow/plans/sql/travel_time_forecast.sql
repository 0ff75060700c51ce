-- Each day's travel times between zones against the median of the seven days before.
WITH t AS (
  SELECT from_zone_id, to_zone_id, CAST(transition_time AT TIME ZONE 'UTC' AS DATE) AS date, travel_time_seconds AS s
  FROM (SELECT DISTINCT * FROM zone_transition_log) WHERE travel_time_seconds >= 0 AND travel_time_seconds < 2147483648
), e AS (
  SELECT d.from_zone_id, d.to_zone_id, d.date, quantile_disc(t.s, 0.5) AS expected
  FROM (SELECT DISTINCT from_zone_id, to_zone_id, date FROM t) d
    JOIN t ON t.from_zone_id = d.from_zone_id AND t.to_zone_id = d.to_zone_id AND t.date BETWEEN d.date - 7 AND d.date - 1
  GROUP BY ALL
)
SELECT from_zone_id, to_zone_id, strftime(date, '%Y%m%d') AS day, count(*) AS transitions, any_value(expected) AS expected_seconds,
       avg(abs(s - expected)) AS mean_error_seconds
FROM t LEFT JOIN e USING (from_zone_id, to_zone_id, date) GROUP BY from_zone_id, to_zone_id, date
