-- The bodies that are one strict JSON array, or null.
-- uses: bodies
SELECT request_id, arrival_ms,
       CASE WHEN json_valid(body) AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN body END AS document
FROM bodies
WHERE json_type(document) IN ('ARRAY', 'NULL')
