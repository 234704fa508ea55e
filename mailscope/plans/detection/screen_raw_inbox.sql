-- uses: scan_mailbox_exports, tolerant_hosts AS wanted_hosts, host_indicators
SELECT source_mail, id, bool_or(is_sender) AS sender_listed,
       count(DISTINCT canonical) FILTER (NOT is_sender) AS n_listed_hosts,
       list_sort(list(DISTINCT indicator)) AS indicators
FROM wanted_hosts
JOIN host_indicators USING (host)
SEMI JOIN scan_mailbox_exports USING (source_mail, id)
GROUP BY source_mail, id
