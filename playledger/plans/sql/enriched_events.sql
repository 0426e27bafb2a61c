-- uses: described_sessions
SELECT tsclient, tsserver, sessid, event, value, video_id, video_name, uadev, geoip
FROM usable_events JOIN described_sessions USING (sessid)
WHERE video_id IS NOT NULL
