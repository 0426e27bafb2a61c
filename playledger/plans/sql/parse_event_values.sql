SELECT *,
       CASE event WHEN 'playing' THEN regexp_full_match(value, '\d{1,18},\d{1,9}(\.\d{1,6})?')
                  WHEN 'buffering' THEN regexp_full_match(value, '\d{1,9},[a-z]+')
                  ELSE regexp_full_match(value, '\d{1,9}(\.\d{1,6})?') END AS well_formed,
       if(well_formed AND event = 'playing', split_part(value, ',', 1), NULL)::BIGINT AS reported_ms,
       if(well_formed AND event = 'playing', split_part(value, ',', 2), NULL)::DOUBLE AS watched_seconds,
       if(well_formed AND event = 'buffering', split_part(value, ',', 1), NULL)::BIGINT AS stall_ms,
       if(well_formed AND event = 'buffering', split_part(value, ',', 2), NULL) AS stall_cause,
       if(well_formed AND event = 'bitrate', value, NULL)::DOUBLE AS bitrate_kbps,
       if(well_formed AND event = 'framerate', value, NULL)::DOUBLE AS frame_rate
FROM event_log
WHERE event IN ('playing', 'buffering', 'bitrate', 'framerate')
