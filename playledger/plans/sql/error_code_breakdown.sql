-- uses: described_sessions
SELECT *, errors / sum(errors) OVER (PARTITION BY day, phase) AS error_share,
       (row_number() OVER (PARTITION BY day, phase ORDER BY sessions DESC, error_code))::INTEGER AS position
FROM (SELECT epoch_ms(tsserver)::DATE AS day, if(played, 'playback', 'start') AS phase, value AS error_code,
             count(*) AS errors, count(DISTINCT sessid) AS sessions
      FROM usable_events JOIN described_sessions USING (sessid)
      WHERE event = 'error'
      GROUP BY 1, 2, 3)
