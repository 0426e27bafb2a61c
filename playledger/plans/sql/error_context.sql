-- uses: usable_events
SELECT e.sessid, e.tsclient, e.tsserver, e.value AS error_code,
       last(b.kbps ORDER BY b.tsclient, b.tsserver, b.kbps) FILTER (b.kbps IS NOT NULL) AS last_bitrate_kbps,
       e.tsclient - max(b.tsclient) FILTER (b.event = 'playing') AS ms_since_playing,
       count(b.stall) FILTER (e.tsclient - b.tsclient <= 60000) AS recent_stalls,
       coalesce(sum(b.stall) FILTER (e.tsclient - b.tsclient <= 60000), 0)::BIGINT AS recent_stall_ms
FROM usable_events AS e
LEFT JOIN usable_events AS b ON b.sessid = e.sessid AND b.tsclient < e.tsclient
WHERE e.event = 'error'
GROUP BY 1, 2, 3, 4
