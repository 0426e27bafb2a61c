-- uses: described_sessions
WITH followed AS (
    SELECT video_id,
           lead(video_id) OVER by_start AS next_video_id,
           lead(first_server_ms) OVER by_start - last_server_ms AS pause_ms
    FROM described_sessions
    WHERE uadev IS NOT NULL AND video_id IS NOT NULL
    WINDOW by_start AS (PARTITION BY uadev ORDER BY first_server_ms, sessid)
), counted AS (
    SELECT video_id, next_video_id, count(*) AS moves
    FROM followed
    WHERE pause_ms <= 1800000 AND next_video_id <> video_id
    GROUP BY video_id, next_video_id
)
SELECT video_id,
       (row_number() OVER (PARTITION BY video_id ORDER BY moves DESC, next_video_id))::INTEGER AS position,
       next_video_id, moves, moves / sum(moves) OVER (PARTITION BY video_id) AS move_share
FROM counted
QUALIFY position <= 5
