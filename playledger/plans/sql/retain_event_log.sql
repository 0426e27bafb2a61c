-- uses: compact_event_log
SELECT * FROM compact_event_log WHERE floor(tsserver / 1000) + 7 * 86400 > epoch(TIMESTAMP '2025-11-02 09:30:00')
