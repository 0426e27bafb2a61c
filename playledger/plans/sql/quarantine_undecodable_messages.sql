-- uses: message_fields
SELECT topic, topic_partition, topic_offset, coalesce(unreadable, 'WRONG_TYPE') AS reason, message
FROM message_fields
WHERE unreadable IS NOT NULL OR tsserver IS NULL OR event IS NULL
   OR tsclient IS NULL AND topic = 'raw'
   OR sessid IS NULL AND (topic = 'raw' OR event = '')
   OR value IS NULL AND (topic = 'raw' OR event IN ('geoip', 'uadev'))
