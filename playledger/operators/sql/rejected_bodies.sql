-- The bodies inside the envelopes of the invalid log.
SELECT dense_rank() OVER (ORDER BY tsserver, raw_payload) AS request_id, tsserver AS arrival_ms,
       last(if(member.type = 'VARCHAR', member.value ->> '$', NULL) ORDER BY member.id) AS body
FROM invalid_event_log,
     json_each(CASE WHEN json_valid(raw_payload) AND NOT regexp_matches(
                        regexp_replace(raw_payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                    THEN raw_payload END) AS member
WHERE error_reason = 'MALFORMED' AND member.key = 'value'
GROUP BY tsserver, raw_payload
