-- uses: source_events=accepted_events, hourly_video_metrics
SELECT * FROM hourly_video_metrics
