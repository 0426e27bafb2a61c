-- The records of valid requests.
-- uses: gateway_route_requests
SELECT tsclient, tsserver, sessid, event, value FROM gateway_route_requests WHERE topic = 'raw'
