-- A peak is reached when a play or the hour begins, so only those moments are tried.
-- uses: active_hours
SELECT epoch_ms(hour_ms) AS metric_hour, video_id, max(running)::INTEGER AS concurrent_plays
FROM (SELECT hour_ms, video_id, count(*) AS running
      FROM active_hours AS a JOIN active_hours AS b USING (hour_ms, video_id)
      WHERE greatest(a.play_server_ms, hour_ms) BETWEEN b.play_server_ms AND b.play_end_ms
      GROUP BY hour_ms, video_id, a.sessid)
GROUP BY 1, 2
