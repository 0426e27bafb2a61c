-- uses: validate_requests
SELECT request_id, arrival_ms AS tsserver, coalesce(forwarded_for, '') AS gateway_ip,
       coalesce(user_agent, '') AS uadev, reject_code AS error_reason, coalesce(body, '') AS raw_payload
FROM ingest_requests JOIN validate_requests USING (request_id)
WHERE reject_code IS NOT NULL
