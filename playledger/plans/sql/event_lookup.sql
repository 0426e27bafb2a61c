SELECT * FROM event_log
WHERE event = 'seek'
  AND tsserver >= epoch_ms(TIMESTAMP '2025-10-28 18:00:00')
  AND tsserver < epoch_ms(TIMESTAMP '2025-10-31 06:00:00')
