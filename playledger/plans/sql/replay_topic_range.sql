SELECT topic, topic_partition, topic_offset,
       row_number() OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS position,
       broker_ts, message
FROM (SELECT 'raw' AS topic, * FROM raw_messages UNION ALL BY NAME SELECT 'dlq' AS topic, * FROM dlq_messages)
WHERE broker_ts >= TIMESTAMPTZ '2025-11-01 18:00:00+00' AND broker_ts < TIMESTAMPTZ '2025-11-01 20:00:00+00'
