-- uses: described_sessions
SELECT epoch_ms(tsserver // 300000 * 300000) AS window_start, video_id, count(DISTINCT sessid) AS viewers,
       coalesce(sum(seconds), 0)::DOUBLE AS watched_seconds
FROM usable_events JOIN described_sessions USING (sessid)
WHERE event = 'playing' AND video_id IS NOT NULL
GROUP BY 1, 2
