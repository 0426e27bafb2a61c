-- uses: usable_events
SELECT seek.sessid, seek.tsclient, seek.tsserver, seek.value, min(playing.tsclient) AS resume_tsclient,
       resume_tsclient - seek.tsclient AS restart_ms
FROM usable_events AS seek
LEFT JOIN usable_events AS playing
       ON playing.sessid = seek.sessid AND playing.event = 'playing'
      AND (playing.tsclient, playing.tsserver) > (seek.tsclient, seek.tsserver)
WHERE seek.event = 'seek'
GROUP BY 1, 2, 3, 4
