-- uses: described_sessions
SELECT video_id, minute_mark, count(*) FILTER (watched >= 60 * minute_mark) AS plays_reaching,
       plays_reaching / count(*) AS retained_share
FROM (SELECT *, unnest([0, 1, 2, 5, 10, 20, 30, 45, 60, 90, 120]) AS minute_mark FROM described_sessions)
WHERE video_id IS NOT NULL AND played
GROUP BY video_id, minute_mark
