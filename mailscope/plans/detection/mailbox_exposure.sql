-- uses: match_indicators
SELECT source_mail, count(DISTINCT id) AS n_mails,
       count(DISTINCT id) FILTER (indicator IS NOT NULL) AS n_matched,
       count(DISTINCT indicator) AS n_indicators, n_matched / nullif(n_mails, 0) AS matched_share,
       rank() OVER (ORDER BY n_matched DESC) AS exposure_rank
FROM mailboxes
LEFT JOIN formatted_mail USING (source_mail)
LEFT JOIN match_indicators USING (source_mail, id)
GROUP BY source_mail
