-- uses: mart_candidates, mart_plays, mart_active_plays, mart_concurrency, mart_devices, mart_watch_time
-- uses: mart_startup, mart_restart, mart_failures, mart_quality
SELECT metric_hour, video_id, video_name,
       coalesce(attempts, 0) AS attempts,
       coalesce(plays, 0) AS plays,
       coalesce(active_plays, 0) AS active_plays,
       coalesce(ended_plays, 0) AS ended_plays,
       coalesce(concurrent_plays, 0) AS concurrent_plays,
       coalesce(unique_devices, 0) AS unique_devices,
       coalesce(total_minutes, 0) AS total_minutes,
       coalesce(minutes_ended_play, 0) AS minutes_ended_play,
       coalesce(video_startup_time_avg_ms, 0) AS video_startup_time_avg_ms,
       coalesce(video_restart_time_avg_ms, 0) AS video_restart_time_avg_ms,
       coalesce(video_start_failures, 0) AS video_start_failures,
       coalesce(video_playback_failures, 0) AS video_playback_failures,
       coalesce(exit_before_video_start, 0) AS exit_before_video_start,
       coalesce(average_bitrate_kbps, 0) AS average_bitrate_kbps,
       coalesce(rebuffering_ratio, 0) AS rebuffering_ratio,
       coalesce(connection_induced_rebuffering_ratio, 0) AS connection_induced_rebuffering_ratio,
       coalesce(average_frame_rate, 0) AS average_frame_rate
FROM mart_candidates
LEFT JOIN mart_plays USING (metric_hour, video_id)
LEFT JOIN mart_active_plays USING (metric_hour, video_id)
LEFT JOIN mart_concurrency USING (metric_hour, video_id)
LEFT JOIN mart_devices USING (metric_hour, video_id)
LEFT JOIN mart_watch_time USING (metric_hour, video_id)
LEFT JOIN mart_startup USING (metric_hour, video_id)
LEFT JOIN mart_restart USING (metric_hour, video_id)
LEFT JOIN mart_failures USING (metric_hour, video_id)
LEFT JOIN mart_quality USING (metric_hour, video_id)
WHERE reason IS NULL
