-- Distinct rows with both times and a session, with the readings of well-formed values.
-- uses: source_events
SELECT *,
       tsserver // 3600000 * 3600000 AS hour_ms,
       CASE WHEN event = 'playing' AND regexp_full_match(value, '\d{1,18},\d{1,9}(\.\d{1,6})?')
            THEN split_part(value, ',', 2) END::DECIMAL(15, 6) AS seconds,
       CASE WHEN event = 'buffering' AND regexp_full_match(value, '\d{1,9},[a-z]+')
            THEN split_part(value, ',', 1) END::BIGINT AS stall,
       CASE WHEN stall IS NOT NULL THEN split_part(value, ',', 2) END AS cause,
       CASE WHEN event = 'bitrate' AND regexp_full_match(value, '\d{1,9}(\.\d{1,6})?')
            THEN value END::DOUBLE AS kbps,
       CASE WHEN event = 'framerate' AND regexp_full_match(value, '\d{1,9}(\.\d{1,6})?')
            THEN value END::DOUBLE AS fps
FROM (SELECT DISTINCT * FROM source_events WHERE tsclient > 0 AND tsserver > 0 AND sessid <> '')
