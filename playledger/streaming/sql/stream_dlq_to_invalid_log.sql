-- uses: message_fields
SELECT tsserver,
       if(event = 'geoip', value, 'API_INTERNAL_GATEWAY') AS gateway_ip,
       if(event = 'uadev', value, 'DLQ_ERROR_AGENT') AS uadev,
       if(event = '', sessid, event) AS error_reason,
       message AS raw_payload,
       strftime(epoch_ms(tsserver), '%Y%m%d')::INTEGER AS event_date
FROM message_fields
WHERE topic = 'dlq' AND unreadable IS NULL
  AND tsserver IS NOT NULL AND gateway_ip || uadev || error_reason IS NOT NULL
