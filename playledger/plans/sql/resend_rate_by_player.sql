SELECT epoch_ms(arrival_ms)::DATE AS day,
       coalesce(nullif(split_part(user_agent, ' ', 1), ''), 'unknown') AS player,
       count(*) AS requests,
       count(*) FILTER (sending > 1) AS resent,
       resent / requests AS resend_rate,
       coalesce(sum(strlen(body)) FILTER (sending > 1), 0)::BIGINT AS resent_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY arrival_ms, request_id) AS sending
      FROM ingest_requests
      WHERE body IS NOT NULL)
GROUP BY 1, 2
