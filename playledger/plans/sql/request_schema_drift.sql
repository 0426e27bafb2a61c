-- uses: batches
WITH records AS (
    SELECT request_id, element.value AS object
    FROM batches, json_each(if(json_type(document) = 'ARRAY', document, '[]')) AS element
    WHERE element.type = 'OBJECT'
)
SELECT coalesce(nullif(split_part(user_agent, ' ', 1), ''), 'unknown') AS player,
       member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
            WHEN member.type <> 'DOUBLE' AND try_cast(member.value ->> '$' AS BIGINT) IS NOT NULL THEN 'integer'
            ELSE 'number' END AS json_type,
       replace(lower(member.key), 'ſ', 's') IN ('tsclient', 'tsserver', 'sessid', 'event', 'value') AS known,
       count(*) AS occurrences, count(DISTINCT request_id) AS requests,
       min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
FROM records JOIN ingest_requests USING (request_id), json_each(object) AS member
GROUP BY 1, 2, 3, 4
