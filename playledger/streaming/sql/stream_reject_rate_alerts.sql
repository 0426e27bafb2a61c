SELECT epoch_ms((epoch_us(broker_ts) // 900000000 - back) * 900000) AS window_start,
       count(*) FILTER (topic = 'raw') AS raw_count,
       count(*) FILTER (topic = 'dlq') AS dlq_count,
       dlq_count / count(*) AS dlq_share,
       dlq_count >= 5 AND 10 * dlq_count >= count(*) AS alert
FROM (SELECT 'raw' AS topic, broker_ts, unnest(range(4)) AS back FROM raw_messages
      UNION ALL
      SELECT 'dlq', broker_ts, unnest(range(4)) FROM dlq_messages)
GROUP BY 1
