-- uses: accepted_events
SELECT sessid, max(tsserver) AS last_seen_ms, count(*) AS records FROM accepted_events GROUP BY sessid
