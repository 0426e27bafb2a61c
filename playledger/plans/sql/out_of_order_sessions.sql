-- uses: usable_events
SELECT sessid, count(*) AS events, count(*) FILTER (newest_ms > tsclient) AS overtaken_events,
       max(newest_ms - tsclient) AS max_displacement_ms
FROM (SELECT *, max(tsclient) OVER (PARTITION BY sessid ORDER BY tsserver
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
      FROM usable_events)
GROUP BY sessid
HAVING overtaken_events > 0
