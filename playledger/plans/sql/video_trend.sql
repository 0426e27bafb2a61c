-- uses: dated_history
SELECT (row_number() OVER (ORDER BY metric_hour))::INTEGER AS position, * EXCLUDE (day)
FROM dated_history
WHERE video_id = 'vd-premiere-01'
  AND metric_hour >= TIMESTAMP '2025-09-26 12:00:00' AND metric_hour < TIMESTAMP '2025-10-26 12:00:00'
