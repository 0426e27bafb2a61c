-- uses: judged_records
SELECT request_id,
       CASE WHEN count(document) = 0 OR bool_or(mistyped) THEN 'MALFORMED_JSON'
            WHEN count(record_index) = 0 THEN 'EMPTY_BATCH'
            ELSE arg_min(fault, record_index) FILTER (fault IS NOT NULL) END AS reject_code,
       if(reject_code = 'MALFORMED_JSON', NULL, min(record_index) FILTER (fault IS NOT NULL)) AS failed_index,
       if(reject_code = 'MALFORMED_JSON', NULL, count(record_index))::INTEGER AS record_count
FROM ingest_requests
LEFT JOIN batches USING (request_id)
LEFT JOIN judged_records USING (request_id)
GROUP BY request_id
