-- uses: active_hours
SELECT epoch_ms(hour_ms) AS metric_hour, video_id, count(*) AS active_plays
FROM active_hours
WHERE video_id IS NOT NULL
GROUP BY 1, 2
