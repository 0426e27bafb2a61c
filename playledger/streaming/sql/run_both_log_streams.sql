-- uses: stream_raw_to_event_log, stream_dlq_to_invalid_log
SELECT log_name, event_date, kind, count(*) AS row_count,
       min(tsserver) AS first_tsserver, max(tsserver) AS last_tsserver
FROM (SELECT 'event_log' AS log_name, event_date, event AS kind, tsserver FROM stream_raw_to_event_log
      UNION ALL
      SELECT 'invalid_event_log', event_date, error_reason, tsserver FROM stream_dlq_to_invalid_log)
GROUP BY log_name, event_date, kind
