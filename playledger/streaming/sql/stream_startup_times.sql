-- uses: usable_events
SELECT attempt.sessid, attempt.tsclient AS attempt_ms, min(playing.tsclient) AS playing_ms,
       playing_ms - attempt_ms AS startup_ms, playing_ms IS NOT NULL AS started
FROM usable_events AS attempt
LEFT JOIN usable_events AS playing
       ON playing.sessid = attempt.sessid AND playing.event = 'playing'
      AND playing.tsclient - attempt.tsclient BETWEEN 0 AND 60000
WHERE attempt.event = 'attempt'
GROUP BY 1, 2
