-- uses: described_sessions
SELECT date_trunc('hour', epoch_ms(ms)) AS metric_hour, video_id,
       coalesce(sum(seconds)::DOUBLE / 60, 0) AS total_minutes,
       coalesce(avg(watched) / 60, 0) AS minutes_ended_play
FROM (SELECT tsserver AS ms, video_id, seconds
      FROM usable_events JOIN described_sessions USING (sessid) WHERE seconds IS NOT NULL
      UNION ALL BY NAME
      SELECT ended_server_ms AS ms, video_id, watched FROM described_sessions WHERE played AND ended)
WHERE video_id IS NOT NULL
GROUP BY 1, 2
