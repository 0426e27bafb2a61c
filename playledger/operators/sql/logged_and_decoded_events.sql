-- The event log together with the raw topic.
-- uses: decoded_events
SELECT tsclient, tsserver, sessid, event, value FROM event_log UNION ALL SELECT * FROM decoded_events
