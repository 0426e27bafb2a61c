-- uses: described_sessions, seek_resume
SELECT date_trunc('hour', epoch_ms(tsserver)) AS metric_hour, video_id, count(*) AS restarts,
       floor(avg(restart_ms) + 0.5)::INTEGER AS video_restart_time_avg_ms
FROM seek_resume JOIN described_sessions USING (sessid)
WHERE video_id IS NOT NULL AND restart_ms <= 86400000
GROUP BY 1, 2
