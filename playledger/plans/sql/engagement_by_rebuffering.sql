-- uses: described_sessions
SELECT CASE WHEN stalled_ms = 0 THEN 'none'
            WHEN 99 * stalled_ms < 1000 * watched THEN 'low'
            WHEN 19 * stalled_ms < 1000 * watched THEN 'medium'
            ELSE 'high' END AS band,
       count(*) AS sessions, avg(watched) / 60 AS avg_minutes,
       avg(ended::INTEGER) AS ended_share, avg(failed::INTEGER) AS error_share
FROM described_sessions
WHERE watched > 0
GROUP BY 1
