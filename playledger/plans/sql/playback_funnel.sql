-- uses: described_sessions
SELECT first_day AS day, video_id, count(*) AS attempted, count(*) FILTER (played) AS started,
       count(*) FILTER (played AND watched >= 60) AS engaged,
       count(*) FILTER (played AND watched >= 60 AND ended) AS completed,
       completed / count(*) AS completion_rate
FROM described_sessions
WHERE video_id IS NOT NULL AND attempt_client_ms IS NOT NULL
GROUP BY 1, 2
