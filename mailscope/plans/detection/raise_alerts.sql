-- uses: match_indicators
SELECT source_mail, id, email_received_on, count(*) AS n_matches,
       list_sort(list(DISTINCT indicator)) AS indicators
FROM match_indicators ANTI JOIN sent_alerts USING (source_mail, id)
GROUP BY source_mail, id, email_received_on
