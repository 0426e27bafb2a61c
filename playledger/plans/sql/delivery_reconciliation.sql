-- uses: decoded_events
SELECT date_trunc('hour', epoch_ms(tsserver)) AS server_hour,
       coalesce(sum(sent), 0)::BIGINT AS published,
       coalesce(sum(kept), 0)::BIGINT AS stored,
       count(sent + kept) AS matched,
       count(*) FILTER (kept IS NULL) AS missing,
       count(*) FILTER (sent IS NULL) AS log_only,
       coalesce(sum(kept - sent) FILTER (kept > sent), 0)::BIGINT AS extra_copies
FROM (SELECT *, count(*) AS sent FROM decoded_events GROUP BY ALL)
FULL JOIN (SELECT *, count(*) AS kept FROM event_log GROUP BY ALL) USING (tsclient, tsserver, sessid, event, value)
GROUP BY 1
