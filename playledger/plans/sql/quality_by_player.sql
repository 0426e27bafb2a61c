-- uses: described_sessions
SELECT first_day AS day, coalesce(nullif(split_part(uadev, ' ', 1), ''), 'unknown') AS player,
       count(*) AS sessions, count(*) FILTER (played) AS plays,
       count(*) FILTER (failed AND NOT played) AS start_failures,
       count(*) FILTER (failed AND played) AS playback_failures,
       avg(startup_ms) AS avg_startup_ms,
       coalesce(sum(stalled_ms) / nullif(sum(stalled_ms) + 1000 * sum(watched)::DOUBLE, 0), 0) AS rebuffering_ratio
FROM described_sessions
GROUP BY 1, 2
