-- uses: described_sessions
SELECT date_trunc('hour', epoch_ms(if(failed, error_server_ms, last_server_ms))) AS metric_hour, video_id,
       count(*) FILTER (failed AND NOT played) AS video_start_failures,
       count(*) FILTER (failed AND played) AS video_playback_failures,
       count(*) FILTER (NOT failed) AS exit_before_video_start
FROM described_sessions
WHERE video_id IS NOT NULL AND (failed OR attempted AND NOT played)
GROUP BY 1, 2
