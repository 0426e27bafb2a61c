-- uses: decoded_events
SELECT DISTINCT * FROM decoded_events
