-- uses: validate_requests
SELECT request_id, record_index, 'raw' AS topic, tsclient, arrival_ms AS tsserver, sessid, event, value
FROM judged_records JOIN validate_requests USING (request_id)
WHERE reject_code IS NULL
UNION ALL
SELECT request_id, 0, 'dlq', arrival_ms, arrival_ms, 'MALFORMED_JSON_ERROR', 'MALFORMED', coalesce(body, '')
FROM ingest_requests JOIN validate_requests USING (request_id)
WHERE reject_code IS NOT NULL
