-- uses: landed_hosts AS wanted_hosts, host_indicators
SELECT source_mail, id, seq, count(DISTINCT (matched_on, canonical, indicator)) AS n_matches,
       list_sort(list(DISTINCT indicator)) AS indicators
FROM wanted_hosts JOIN host_indicators USING (host) ANTI JOIN sent_alerts USING (source_mail, id)
WHERE source_mail IS NOT NULL
GROUP BY source_mail, id, seq
QUALIFY seq = min(seq) OVER (PARTITION BY source_mail, id)
