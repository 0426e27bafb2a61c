-- The events of the raw messages that decode.
-- uses: message_fields
SELECT tsclient, tsserver, sessid, event, value
FROM message_fields
WHERE topic = 'raw' AND unreadable IS NULL
  AND tsclient IS NOT NULL AND tsserver IS NOT NULL AND sessid || event || value IS NOT NULL
