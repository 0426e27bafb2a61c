-- The event log together with those events of the raw topic that have not expired.
-- uses: decoded_events
SELECT tsclient, tsserver, sessid, event, value FROM event_log
UNION ALL SELECT * FROM decoded_events WHERE tsserver >= epoch_ms(TIMESTAMP '2025-11-01 09:30:01')
