-- uses: described_sessions
SELECT day, video_id, len(waits) AS startups,
       waits[(50 * startups + 99) // 100] AS p50_ms,
       waits[(90 * startups + 99) // 100] AS p90_ms,
       waits[(99 * startups + 99) // 100] AS p99_ms,
       len([ms FOR ms IN waits IF ms > 2000]) / startups AS slow_share
FROM (SELECT epoch_ms(play_server_ms)::DATE AS day, video_id, list_sort(list(startup_ms)) AS waits
      FROM described_sessions
      WHERE video_id IS NOT NULL AND startup_ms IS NOT NULL
      GROUP BY 1, 2)
