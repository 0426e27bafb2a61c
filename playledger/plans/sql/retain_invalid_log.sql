-- uses: compact_invalid_log
SELECT * FROM compact_invalid_log WHERE floor(tsserver / 1000) + 3 * 86400 > epoch(TIMESTAMP '2025-11-02 09:30:00')
