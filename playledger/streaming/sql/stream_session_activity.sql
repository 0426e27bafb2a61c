WITH gaps AS (
    SELECT *, tsserver - lag(tsserver) OVER (PARTITION BY sessid ORDER BY tsserver) AS gap_ms
    FROM event_log
    WHERE tsserver > 0 AND sessid <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY sessid ORDER BY tsserver) AS stretch
    FROM gaps
)
SELECT sessid, min(tsserver) AS start_ms, max(tsserver) AS last_ms, count(*) AS events,
       count(*) FILTER (event = 'error') AS errors
FROM numbered
GROUP BY sessid, stretch
