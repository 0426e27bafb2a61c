SELECT tsserver, error_reason, raw_payload FROM invalid_event_log
WHERE error_reason = 'MALFORMED'
  AND tsserver >= epoch_ms(TIMESTAMP '2025-10-29 12:00:00')
  AND tsserver < epoch_ms(TIMESTAMP '2025-10-31 12:00:00')
