-- uses: described_sessions
SELECT sessid, video_id, video_name, uadev, geoip, video_count FROM described_sessions
