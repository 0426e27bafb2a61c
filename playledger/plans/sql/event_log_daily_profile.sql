-- uses: compact_event_log, parse_event_values
SELECT event_date, event, count(*) AS row_count,
       count(DISTINCT (tsclient, tsserver, sessid, value)) AS distinct_rows,
       count(DISTINCT sessid) FILTER (sessid <> '') AS sessions,
       count(*) FILTER (tsclient <= 0) AS no_client_time,
       count(*) FILTER (sessid = '') AS no_sessid,
       count(*) FILTER (value = '') AS empty_values,
       count(*) FILTER (NOT well_formed) AS malformed_values,
       max(length(value))::INTEGER AS longest_value
FROM compact_event_log
LEFT JOIN (SELECT DISTINCT event, value, well_formed FROM parse_event_values) USING (event, value)
GROUP BY event_date, event
