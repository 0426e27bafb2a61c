-- uses: described_sessions
WITH openings AS (
    SELECT *, first_server_ms - max(last_server_ms) OVER (
                  PARTITION BY uadev ORDER BY first_server_ms
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1800000 AS opens
    FROM described_sessions
    WHERE uadev IS NOT NULL
)
SELECT uadev, min(first_server_ms) AS start_ms, max(last_server_ms) AS end_ms, count(*) AS sessions,
       count(DISTINCT video_id) AS videos, sum(watched)::DOUBLE AS watched_seconds
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uadev ORDER BY first_server_ms) AS visit FROM openings)
GROUP BY uadev, visit
