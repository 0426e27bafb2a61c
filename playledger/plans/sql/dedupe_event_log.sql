SELECT tsclient, coalesce(min(tsserver) FILTER (tsserver > 0), 0) AS tsserver, sessid, event, value,
       count(*) AS copies, count(DISTINCT tsserver) AS deliveries
FROM event_log
GROUP BY tsclient, sessid, event, value
