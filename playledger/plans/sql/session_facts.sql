-- uses: described_sessions
SELECT sessid, events, first_server_ms, last_server_ms, attempt_client_ms, play_client_ms, play_server_ms,
       ended_server_ms, error_server_ms, watched::DOUBLE AS watched_seconds,
       CASE WHEN played AND failed THEN 'playback_failure'
            WHEN played AND ended THEN 'ended'
            WHEN played THEN 'abandoned'
            WHEN failed THEN 'start_failure'
            WHEN attempted THEN 'exit_before_start'
            ELSE 'no_attempt' END AS outcome
FROM described_sessions
