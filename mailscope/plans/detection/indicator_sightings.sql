-- uses: match_indicators, load_indicators, stored_mail
SELECT indicator, count(DISTINCT (source_mail, id)) FILTER (id IS NOT NULL) AS n_mails,
       count(DISTINCT source_mail) AS n_mailboxes, count(DISTINCT host) AS n_hosts,
       min(email_received_on) FILTER (received IS NOT NULL) AS first_seen,
       max(email_received_on) FILTER (received IS NOT NULL) AS last_seen
FROM load_indicators
LEFT JOIN match_indicators USING (indicator)
LEFT JOIN (SELECT DISTINCT email_received_on, received FROM stored_mail) USING (email_received_on)
GROUP BY indicator
