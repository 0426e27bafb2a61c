-- uses: gateway_route_requests
SELECT leader AS sessid, max(tsserver) AS last_seen_ms, count(*) AS requests,
       count(*) FILTER (sessions > 1) AS mixed_requests
FROM (SELECT tsserver, arg_min(sessid, record_index) AS leader, count(DISTINCT sessid) AS sessions
      FROM gateway_route_requests
      WHERE topic = 'raw'
      GROUP BY request_id, tsserver)
GROUP BY leader
