-- A peak is reached when a play or the minute begins, so only those moments are tried.
-- uses: described_sessions
WITH minutes AS (
    SELECT sessid, play_server_ms, play_end_ms,
           unnest(generate_series(play_server_ms // 60000 * 60000, play_end_ms, 60000)) AS minute_ms
    FROM described_sessions
    WHERE played
), moments AS (
    SELECT minute_ms, a.play_server_ms, greatest(a.play_server_ms, minute_ms) AS at_ms, count(*) AS running
    FROM minutes AS a JOIN minutes AS b USING (minute_ms)
    WHERE greatest(a.play_server_ms, minute_ms) BETWEEN b.play_server_ms AND b.play_end_ms
    GROUP BY minute_ms, a.sessid, a.play_server_ms
)
SELECT epoch_ms(minute_ms) AS minute_start, count(*) FILTER (play_server_ms >= minute_ms) AS started_plays,
       count(*) AS active_plays, max(running) AS peak_plays, first(at_ms ORDER BY running DESC, at_ms) AS peak_at_ms
FROM moments
GROUP BY minute_ms
