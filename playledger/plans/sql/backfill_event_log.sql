-- uses: stream_raw_to_event_log, compact_event_log
SELECT * FROM stream_raw_to_event_log EXCEPT SELECT * FROM compact_event_log
