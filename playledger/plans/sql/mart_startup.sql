-- uses: described_sessions
SELECT date_trunc('hour', epoch_ms(play_server_ms)) AS metric_hour, video_id, count(*) AS startups,
       floor(avg(startup_ms) + 0.5)::INTEGER AS video_startup_time_avg_ms
FROM described_sessions
WHERE video_id IS NOT NULL AND startup_ms IS NOT NULL
GROUP BY 1, 2
