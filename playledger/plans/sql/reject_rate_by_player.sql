-- uses: validate_requests
WITH codes AS (
    SELECT epoch_ms(arrival_ms)::DATE AS day,
           coalesce(nullif(split_part(user_agent, ' ', 1), ''), 'unknown') AS player,
           reject_code, count(*) AS n, sum(record_count) AS records
    FROM ingest_requests JOIN validate_requests USING (request_id)
    GROUP BY 1, 2, 3
)
SELECT day, player, sum(n)::BIGINT AS requests,
       coalesce(sum(n) FILTER (reject_code IS NOT NULL), 0)::BIGINT AS rejected,
       rejected / requests AS reject_rate,
       coalesce(sum(records) FILTER (reject_code IS NULL), 0)::BIGINT AS accepted_records,
       first(reject_code ORDER BY n DESC, reject_code) FILTER (reject_code IS NOT NULL) AS top_reason
FROM codes
GROUP BY day, player
