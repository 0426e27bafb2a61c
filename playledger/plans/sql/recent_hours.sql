-- uses: dated_history
SELECT (row_number() OVER (ORDER BY metric_hour DESC, video_id))::INTEGER AS position, * EXCLUDE (day)
FROM dated_history
QUALIFY position <= 100
