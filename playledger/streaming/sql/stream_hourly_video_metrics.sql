-- uses: source_events=decoded_events, hourly_video_metrics
SELECT * FROM hourly_video_metrics
