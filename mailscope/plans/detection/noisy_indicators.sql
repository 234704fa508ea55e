-- uses: match_indicators, mail_labels
SELECT indicator, count(*) AS n_mails, count(label) AS n_judged,
       count(*) FILTER (NOT label) AS n_harmless, n_harmless / n_judged AS harmless_share
FROM (SELECT DISTINCT source_mail, id, indicator FROM match_indicators)
LEFT JOIN mail_labels USING (source_mail, id)
GROUP BY indicator
HAVING 2 * n_harmless > n_judged
