-- uses: described_sessions
WITH bitrates AS (
    SELECT sessid, tsclient, last(kbps ORDER BY tsserver, kbps) AS kbps
    FROM usable_events
    WHERE kbps IS NOT NULL
    GROUP BY sessid, tsclient
), reports AS (
    SELECT report.sessid, report.tsserver, report.seconds::DOUBLE AS seconds, bitrates.kbps
    FROM (SELECT * FROM usable_events WHERE seconds IS NOT NULL) AS report
    ASOF LEFT JOIN bitrates ON bitrates.sessid = report.sessid AND report.tsclient > bitrates.tsclient
)
SELECT epoch_ms(tsserver)::DATE AS day, video_id,
       coalesce(sum(seconds) FILTER (kbps IS NOT NULL), 0) / 60 AS rated_minutes,
       coalesce(sum(seconds) FILTER (kbps IS NULL), 0) / 60 AS unrated_minutes,
       coalesce(sum(seconds * kbps), 0) / 8e6 AS gigabytes,
       sum(seconds * kbps) / nullif(60 * rated_minutes, 0) AS played_kbps
FROM reports JOIN described_sessions USING (sessid)
WHERE video_id IS NOT NULL
GROUP BY 1, 2
