-- One row per session with its attributes, milestones and totals.
-- uses: usable_events
SELECT sessid,
       last(value ORDER BY tsclient, tsserver, value) FILTER (event = 'video_id' AND value <> '') AS video_id,
       last(value ORDER BY tsclient, tsserver, value) FILTER (event = 'video_name' AND value <> '') AS video_name,
       last(value ORDER BY tsclient, tsserver, value) FILTER (event = 'uadev' AND value <> '') AS uadev,
       last(value ORDER BY tsclient, tsserver, value) FILTER (event = 'geoip' AND value <> '') AS geoip,
       count(DISTINCT value) FILTER (event = 'video_id' AND value <> '') AS video_count,
       count(*) AS events,
       min(tsserver) AS first_server_ms,
       max(tsserver) AS last_server_ms,
       max(tsclient) AS last_client_ms,
       min(tsclient) FILTER (event = 'attempt') AS attempt_client_ms,
       min(tsclient) FILTER (event = 'playing') AS play_client_ms,
       min(tsserver) FILTER (event = 'playing') AS play_server_ms,
       min(tsserver) FILTER (event = 'ended') AS ended_server_ms,
       min(tsserver) FILTER (event = 'error') AS error_server_ms,
       bool_or(event = 'attempt') AS attempted,
       bool_or(event = 'playing') AS played,
       bool_or(event = 'ended') AS ended,
       bool_or(event = 'error') AS failed,
       count(*) FILTER (event = 'buffering') AS buffering_rows,
       coalesce(sum(seconds), 0) AS watched,
       coalesce(sum(stall), 0)::BIGINT AS stalled_ms,
       coalesce(sum(stall) FILTER (cause = 'connection'), 0)::BIGINT AS connection_ms,
       epoch_ms(first_server_ms)::DATE AS first_day,
       least(last_server_ms, play_server_ms + 86400000) AS play_end_ms,
       CASE WHEN play_client_ms - attempt_client_ms BETWEEN 0 AND 86400000
            THEN play_client_ms - attempt_client_ms END AS startup_ms
FROM usable_events
GROUP BY sessid
