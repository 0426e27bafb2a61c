-- The request bodies to judge, unless a statement names others.
SELECT request_id, arrival_ms, body FROM ingest_requests
