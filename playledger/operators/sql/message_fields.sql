-- The fields of every message of both topics. A field of the wrong type is null.
-- DuckDB takes trailing commas, NaN and Infinity for JSON, so those are looked for outside strings.
WITH messages AS (
    SELECT *,
           CASE WHEN json_valid(message) AND NOT regexp_matches(
                    regexp_replace(message, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN message END AS document
    FROM (SELECT 'raw' AS topic, * FROM raw_messages UNION ALL BY NAME SELECT 'dlq' AS topic, * FROM dlq_messages)
), members AS (
    SELECT topic, topic_partition, topic_offset, member.key, member.type, member.value ->> '$' AS text
    FROM messages, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY topic, topic_partition, topic_offset, member.key
                               ORDER BY member.id DESC) = 1
), typed AS (
    SELECT *,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS as_time,
           CASE WHEN type = 'VARCHAR' THEN text END AS as_text
    FROM members
    WHERE type <> 'NULL'
)
SELECT topic, topic_partition, topic_offset, message,
       CASE WHEN message IS NULL THEN 'NO_MESSAGE'
            WHEN document IS NULL THEN 'NOT_JSON'
            WHEN json_type(document) <> 'OBJECT' THEN 'NOT_OBJECT' END AS unreadable,
       if(bool_or(key = 'tsclient'), max(as_time) FILTER (key = 'tsclient'), 0) AS tsclient,
       if(bool_or(key = 'tsserver'), max(as_time) FILTER (key = 'tsserver'), 0) AS tsserver,
       if(bool_or(key = 'sessid'), max(as_text) FILTER (key = 'sessid'), '') AS sessid,
       if(bool_or(key = 'event'), max(as_text) FILTER (key = 'event'), '') AS event,
       if(bool_or(key = 'value'), max(as_text) FILTER (key = 'value'), '') AS value
FROM messages
LEFT JOIN typed USING (topic, topic_partition, topic_offset)
GROUP BY topic, topic_partition, topic_offset, message, document
