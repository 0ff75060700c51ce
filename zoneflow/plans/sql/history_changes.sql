-- What the messages of each day add to each day of the position history.
WITH new AS (
  SELECT strftime(m.message_time AT TIME ZONE 'UTC', '%Y%m%d') AS run_day, strftime(p.event_time AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS n
  FROM position_messages m JOIN ({usable_pings}) p USING (topic_partition, record_offset) GROUP BY ALL
), first AS (
  SELECT strftime(message_time AT TIME ZONE 'UTC', '%Y%m%d') AS run_day, day, count(*) AS n FROM ({position_history}) GROUP BY ALL
)
SELECT run_day, day, new.n AS new_messages, coalesce(first.n, 0) AS new_readings,
       CAST(sum(coalesce(first.n, 0)) OVER (PARTITION BY day ORDER BY run_day) AS BIGINT) AS stored_readings
FROM new LEFT JOIN first USING (run_day, day)
