-- The hours of the mart that are not frozen, after retention and a refresh.
-- uses: source_events=logged_and_unexpired_events, seek_resume=seeks_across_retention, hourly_video_metrics
SELECT * FROM hourly_video_metrics WHERE metric_hour >= TIMESTAMP '2025-11-01 10:00:00'
