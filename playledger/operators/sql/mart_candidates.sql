-- Every hour and video that a session touches, with the limit of the mart that it breaks, if any.
-- uses: active_hours
SELECT *,
       CASE WHEN video_id = '' THEN 'NO_VIDEO_ID'
            WHEN length(video_id) > 32 THEN 'VIDEO_ID_TOO_LONG'
            WHEN video_name IS NULL THEN 'NO_VIDEO_NAME'
            WHEN length(video_name) > 100 THEN 'VIDEO_NAME_TOO_LONG' END AS reason
FROM (SELECT epoch_ms(hour_ms) AS metric_hour, coalesce(video_id, '') AS video_id,
             max(video_name) AS video_name, count(*) AS sessions
      FROM (SELECT sessid, hour_ms FROM usable_events UNION SELECT sessid, hour_ms FROM active_hours)
      JOIN described_sessions USING (sessid)
      GROUP BY 1, 2)
