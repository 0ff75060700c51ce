-- Messages the jobs cannot use, with the reason.
WITH m AS (
  SELECT *, json_valid(value)
            AND json_type(CASE WHEN json_valid(value) THEN value ELSE '0' END) = 'OBJECT' AS ok
  FROM position_messages
), j AS (
  SELECT *, CASE WHEN ok THEN value ELSE '{}' END AS obj FROM m
)
SELECT topic_partition, record_offset, message_time, key, value,
       CASE WHEN NOT ok THEN 'invalid_json' ELSE 'missing_coordinates' END AS reason
FROM j
WHERE NOT ok
   OR json_extract_string(obj, '$.latitude') IS NULL
   OR json_extract_string(obj, '$.longitude') IS NULL
