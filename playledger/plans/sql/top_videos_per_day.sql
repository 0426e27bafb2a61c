-- uses: dated_history
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY plays DESC, video_id))::INTEGER AS position,
       video_id, video_name, plays, total_minutes, plays / sum(plays) OVER (PARTITION BY day) AS play_share
FROM (SELECT day, video_id, arg_max(video_name, metric_hour) AS video_name,
             sum(coalesce(plays, 0))::BIGINT AS plays, sum(coalesce(total_minutes, 0)) AS total_minutes
      FROM dated_history
      GROUP BY day, video_id)
WHERE plays > 0
QUALIFY position <= 10
