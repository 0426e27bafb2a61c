-- The wait after each seek. One that the event log lacks is not resumed by an expired playing row.
-- uses: usable_events
SELECT seek.sessid, seek.tsclient, seek.tsserver, seek.value, min(playing.tsclient) - seek.tsclient AS restart_ms
FROM (SELECT * FROM usable_events
      LEFT JOIN (SELECT DISTINCT *, true AS logged FROM event_log) USING (tsclient, tsserver, sessid, event, value)
      WHERE event = 'seek') AS seek
JOIN usable_events AS playing
  ON playing.sessid = seek.sessid AND playing.event = 'playing'
 AND (playing.tsclient, playing.tsserver) > (seek.tsclient, seek.tsserver)
WHERE logged OR playing.tsserver >= epoch_ms(TIMESTAMP '2025-11-01 09:30:01')
GROUP BY 1, 2, 3, 4
