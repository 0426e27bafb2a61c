-- uses: dated_history
SELECT CASE grouping(day, video_id) WHEN 0 THEN 'day_video' WHEN 1 THEN 'day' WHEN 2 THEN 'video'
                                    ELSE 'total' END AS level,
       day, video_id, count(*) AS mart_rows,
       sum(coalesce(attempts, 0))::BIGINT AS attempts,
       sum(coalesce(plays, 0))::BIGINT AS plays,
       sum(coalesce(ended_plays, 0))::BIGINT AS ended_plays,
       sum(coalesce(video_start_failures, 0))::BIGINT AS video_start_failures,
       sum(coalesce(total_minutes, 0)) AS total_minutes,
       max(concurrent_plays) AS peak_video_concurrency,
       sum(video_startup_time_avg_ms * plays) FILTER (plays > 0)
           / sum(plays) FILTER (plays > 0 AND video_startup_time_avg_ms IS NOT NULL) AS startup_ms,
       sum(average_bitrate_kbps * total_minutes) FILTER (total_minutes > 0)
           / sum(total_minutes) FILTER (total_minutes > 0 AND average_bitrate_kbps IS NOT NULL) AS bitrate_kbps
FROM dated_history
GROUP BY CUBE (day, video_id)
HAVING count(*) > 0
