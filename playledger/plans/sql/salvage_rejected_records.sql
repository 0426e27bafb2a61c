-- uses: bodies=rejected_bodies, judged_records
SELECT DISTINCT tsclient, arrival_ms AS tsserver, sessid, event, value FROM judged_records WHERE fault IS NULL
