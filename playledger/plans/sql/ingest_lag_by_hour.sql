-- uses: usable_events
SELECT epoch_ms(hour_ms) AS server_hour, len(lags) AS events,
       len([ms FOR ms IN lags IF ms < 0]) AS ahead_events,
       len([ms FOR ms IN lags IF ms > 600000]) AS late_events,
       lags[(50 * events + 99) // 100] AS p50_ms,
       lags[(95 * events + 99) // 100] AS p95_ms,
       lags[(99 * events + 99) // 100] AS p99_ms,
       lags[events] AS max_ms
FROM (SELECT hour_ms, list_sort(list(tsserver - tsclient)) AS lags FROM usable_events GROUP BY hour_ms)
