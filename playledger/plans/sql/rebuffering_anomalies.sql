-- uses: dated_history
WITH used AS (SELECT * FROM dated_history WHERE active_plays > 0 AND rebuffering_ratio BETWEEN 0 AND 1)
SELECT hour.metric_hour, video_id, hour.rebuffering_ratio, count(*) AS baseline_rows,
       avg(earlier.rebuffering_ratio::DOUBLE) AS baseline_mean,
       stddev_samp(earlier.rebuffering_ratio::DOUBLE) AS baseline_stddev,
       (hour.rebuffering_ratio - baseline_mean) / baseline_stddev AS z_score
FROM used AS hour JOIN used AS earlier USING (video_id)
WHERE earlier.metric_hour >= hour.metric_hour - INTERVAL 30 DAY AND earlier.metric_hour < hour.metric_hour
GROUP BY 1, 2, 3
HAVING baseline_rows >= 12 AND count(DISTINCT earlier.rebuffering_ratio) > 1 AND z_score > 3
