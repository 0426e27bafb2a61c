-- uses: decoded_events
SELECT date_trunc('hour', epoch_ms(tsserver)) AS hour_start, event, count(*) AS events
FROM decoded_events
GROUP BY 1, 2
