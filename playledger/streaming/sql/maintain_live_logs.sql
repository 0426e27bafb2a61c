-- uses: decoded_events, stream_dlq_to_invalid_log
WITH held AS (
    SELECT 'event_log' AS log_name, 7 AS days, true AS initial, tsserver FROM event_log
    UNION ALL SELECT 'event_log', 7, false, tsserver FROM decoded_events
    UNION ALL SELECT 'invalid_event_log', 3, true, tsserver FROM invalid_event_log
    UNION ALL SELECT 'invalid_event_log', 3, false, tsserver FROM stream_dlq_to_invalid_log
)
SELECT log_name, strftime(epoch_ms(tsserver), '%Y%m%d')::INTEGER AS event_date,
       count(*) FILTER (initial) AS initial_rows, count(*) FILTER (NOT initial) AS appended_rows,
       count(*) FILTER (floor(tsserver / 1000) + days * 86400 <= epoch(TIMESTAMP '2025-11-04 18:00:00'))
           AS expired_rows,
       count(*) - expired_rows AS kept_rows, kept_rows AS rows_on_disk
FROM held
GROUP BY 1, 2
