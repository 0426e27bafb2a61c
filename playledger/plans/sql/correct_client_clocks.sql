-- uses: usable_events
SELECT tsclient, tsserver, sessid, event, value, min(lag) AS clock_offset_ms,
       tsclient + clock_offset_ms AS corrected_ms, tsserver - corrected_ms AS delay_ms
FROM usable_events JOIN (SELECT DISTINCT sessid, tsserver - tsclient AS lag FROM usable_events) USING (sessid)
WHERE lag >= tsserver::HUGEINT - tsclient - 604800000
GROUP BY 1, 2, 3, 4, 5
