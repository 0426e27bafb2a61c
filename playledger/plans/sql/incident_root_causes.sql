-- uses: described_sessions
WITH judged AS (
    SELECT first_day AS day, video_id, split_part(uadev, ' ', 1) AS player,
           if(regexp_matches(geoip, '[.:]'), regexp_extract(geoip, '(?s)^(.*)[.:]', 1), geoip) AS network,
           failed OR buffering_rows >= 3 AS bad
    FROM described_sessions
    WHERE video_id || uadev || geoip IS NOT NULL
), slices AS (
    SELECT day, video_id, player, network, grouping(video_id, player, network) AS freed,
           count(*) AS sessions, count(*) FILTER (bad) AS bad_sessions
    FROM judged
    GROUP BY day, CUBE (video_id, player, network)
), qualifying AS (
    SELECT s.*, s.bad_sessions / s.sessions / (d.bad_sessions / d.sessions) AS lift
    FROM slices AS s JOIN slices AS d ON d.day = s.day AND d.freed = 7
    WHERE s.bad_sessions >= 2 AND 100 * s.bad_sessions >= d.bad_sessions
      AND 2 * s.bad_sessions * d.sessions >= 3 * s.sessions * d.bad_sessions
)
SELECT * EXCLUDE (freed)
FROM qualifying AS s
WHERE NOT EXISTS (SELECT * FROM qualifying AS wider
                  WHERE wider.day = s.day AND wider.freed <> s.freed
                    AND (wider.video_id IS NULL OR wider.video_id = s.video_id)
                    AND (wider.player IS NULL OR wider.player = s.player)
                    AND (wider.network IS NULL OR wider.network = s.network))
