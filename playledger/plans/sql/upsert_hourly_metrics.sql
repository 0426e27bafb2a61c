-- uses: hourly_video_metrics, dated_history
SELECT fresh.*, if(old.video_name IS NULL, 'inserted', 'updated') AS action
FROM hourly_video_metrics AS fresh LEFT JOIN dated_history AS old USING (metric_hour, video_id)
UNION ALL
SELECT * EXCLUDE (day), 'kept' FROM dated_history ANTI JOIN hourly_video_metrics USING (metric_hour, video_id)
