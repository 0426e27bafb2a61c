-- uses: validate_requests
SELECT if(reject_code IS NULL, 'raw', 'dlq') AS topic, reject_code, count(*) AS requests,
       if(reject_code IS NULL, sum(record_count), count(*))::BIGINT AS messages,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM ingest_requests JOIN validate_requests USING (request_id)
GROUP BY reject_code
