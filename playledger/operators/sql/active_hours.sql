-- Each play with each hour in which it is active.
-- uses: described_sessions
SELECT *, unnest(generate_series(play_server_ms // 3600000 * 3600000, play_end_ms, 3600000)) AS hour_ms
FROM described_sessions
WHERE played
