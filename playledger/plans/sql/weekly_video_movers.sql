-- uses: dated_history
SELECT *, if(prior_plays > 0, (plays - prior_plays) / prior_plays, NULL) AS growth,
       rank() OVER (ORDER BY plays DESC) AS week_rank,
       rank() OVER (ORDER BY prior_plays DESC) AS prior_rank,
       prior_rank - week_rank AS rank_gain
FROM (SELECT video_id,
             coalesce(sum(plays) FILTER (metric_hour >= TIMESTAMP '2025-10-19 12:00:00'), 0)::BIGINT AS plays,
             coalesce(sum(plays) FILTER (metric_hour < TIMESTAMP '2025-10-19 12:00:00'), 0)::BIGINT AS prior_plays
      FROM dated_history
      WHERE metric_hour >= TIMESTAMP '2025-10-12 12:00:00' AND metric_hour < TIMESTAMP '2025-10-26 12:00:00'
      GROUP BY video_id)
