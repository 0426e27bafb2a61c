-- Every element of every batch with its fields and its own fault, if any.
-- uses: batches
WITH elements AS (
    SELECT request_id, arrival_ms, element.key::INTEGER AS record_index, element.type AS element_type,
           if(element.type = 'OBJECT', element.value, '{}') AS object
    FROM batches, json_each(if(json_type(document) = 'ARRAY', document, '[]')) AS element
), members AS (
    SELECT request_id, record_index, replace(lower(member.key), 'ſ', 's') AS name, member.id, member.type,
           member.value ->> '$' AS text
    FROM elements, json_each(object) AS member
    WHERE member.type <> 'NULL'
), records AS (
    SELECT request_id, arrival_ms, record_index,
           try_cast(arg_max(text, id) FILTER (name = 'tsclient') AS BIGINT) AS tsclient,
           arg_max(text, id) FILTER (name = 'sessid') AS sessid,
           arg_max(text, id) FILTER (name = 'event') AS event,
           arg_max(text, id) FILTER (name = 'value') AS value,
           bool_or(element_type NOT IN ('OBJECT', 'NULL')
                   OR name IN ('sessid', 'event', 'value') AND type <> 'VARCHAR'
                   OR name IN ('tsclient', 'tsserver')
                      AND (type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(text AS BIGINT) IS NULL)) AS mistyped
    FROM elements
    LEFT JOIN members USING (request_id, record_index)
    GROUP BY request_id, arrival_ms, record_index
)
SELECT *,
       CASE WHEN mistyped THEN 'MALFORMED_JSON'
            WHEN coalesce(tsclient, 0) <= 0 THEN 'INVALID_TSCLIENT'
            WHEN coalesce(sessid, '') = '' THEN 'MISSING_SESSID'
            WHEN coalesce(event, '') = '' THEN 'MISSING_EVENT'
            WHEN coalesce(value, '') = '' THEN 'MISSING_VALUE' END AS fault
FROM records
