-- uses: described_sessions
SELECT epoch_ms(hour_ms) AS metric_hour, video_id, count(DISTINCT uadev) AS unique_devices
FROM usable_events JOIN described_sessions USING (sessid)
WHERE video_id IS NOT NULL AND uadev IS NOT NULL
GROUP BY 1, 2
