-- Messages, unusable ones and lags of readings per topic partition and day of arrival.
WITH m AS (
  SELECT m.topic_partition, strftime(m.message_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, q.reason,
         CASE WHEN p.event_time IS NOT NULL THEN greatest(0, coalesce(CAST(floor((epoch_us(max(p.event_time) OVER w) - epoch_us(p.event_time)) / 1000000) AS BIGINT), 0)) END AS lag
  FROM position_messages m LEFT JOIN ({usable_pings}) p USING (topic_partition, record_offset)
    LEFT JOIN ({quarantined_messages}) q USING (topic_partition, record_offset)
  WINDOW w AS (PARTITION BY m.topic_partition ORDER BY m.record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic_partition, day, count(*) AS messages, count(*) FILTER (reason = 'invalid_json') AS invalid_json,
       count(*) FILTER (reason = 'missing_coordinates') AS missing_coordinates, count(*) FILTER (lag > 10) AS late,
       quantile_disc(lag, 0.99) AS p99_lag_seconds, max(lag) AS max_lag_seconds
FROM m GROUP BY ALL
