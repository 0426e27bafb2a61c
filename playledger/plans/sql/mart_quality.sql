-- uses: described_sessions
WITH totals AS (
    SELECT hour_ms, video_id, avg(kbps) AS mean_kbps, avg(fps) AS mean_fps, sum(stall) AS stalls_ms,
           sum(stall) FILTER (cause = 'connection') AS connection_stalls_ms,
           nullif(coalesce(sum(stall), 0) + 1000 * coalesce(sum(seconds), 0)::DOUBLE, 0) AS total_ms
    FROM usable_events JOIN described_sessions USING (sessid)
    WHERE video_id IS NOT NULL AND coalesce(seconds, stall, kbps, fps) IS NOT NULL
    GROUP BY hour_ms, video_id
)
SELECT epoch_ms(hour_ms) AS metric_hour, video_id, coalesce(mean_kbps, 0) AS average_bitrate_kbps,
       coalesce(stalls_ms / total_ms, 0)::FLOAT AS rebuffering_ratio,
       coalesce(connection_stalls_ms / total_ms, 0)::FLOAT AS connection_induced_rebuffering_ratio,
       coalesce(mean_fps, 0)::FLOAT AS average_frame_rate
FROM totals
