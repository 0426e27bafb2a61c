-- uses: described_sessions
SELECT date_trunc('hour', epoch_ms(ms)) AS metric_hour, video_id,
       count(*) FILTER (kind = 'attempt') AS attempts,
       count(*) FILTER (kind = 'play') AS plays,
       count(*) FILTER (kind = 'end') AS ended_plays
FROM (SELECT 'attempt' AS kind, tsserver AS ms, video_id
      FROM usable_events JOIN described_sessions USING (sessid) WHERE event = 'attempt'
      UNION ALL
      SELECT 'play', play_server_ms, video_id FROM described_sessions WHERE played
      UNION ALL
      SELECT 'end', ended_server_ms, video_id FROM described_sessions WHERE played AND ended)
WHERE video_id IS NOT NULL
GROUP BY 1, 2
