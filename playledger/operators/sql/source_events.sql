-- The events that sessions are made from, unless a statement names others.
SELECT tsclient, tsserver, sessid, event, value FROM event_log
