-- uses: source_events=logged_and_decoded_events, hourly_video_metrics
SELECT * FROM hourly_video_metrics
