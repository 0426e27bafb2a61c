-- uses: described_sessions
SELECT sessid, count(*) AS reports, first(kbps ORDER BY tsclient, tsserver, kbps) AS first_kbps,
       count(*) FILTER (kbps > previous) AS up_switches, count(*) FILTER (kbps < previous) AS down_switches,
       sum(kbps * held_ms) / nullif(sum(held_ms), 0) AS weighted_kbps
FROM (SELECT *, lag(kbps) OVER in_order AS previous,
             coalesce(lead(tsclient) OVER in_order, last_client_ms) - tsclient AS held_ms
      FROM usable_events JOIN described_sessions USING (sessid)
      WHERE kbps IS NOT NULL
      WINDOW in_order AS (PARTITION BY sessid ORDER BY tsclient, tsserver, kbps))
GROUP BY sessid
