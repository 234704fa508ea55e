-- uses: stored_hosts
WITH totals AS (SELECT source_mail, count(DISTINCT id) AS n_all FROM formatted_mail GROUP BY ALL),
counts AS (SELECT source_mail, host, count(DISTINCT id) AS n_mails FROM stored_hosts GROUP BY ALL)
SELECT source_mail,
       row_number() OVER (PARTITION BY source_mail ORDER BY n_mails DESC, host)::INTEGER AS host_no,
       host, n_mails, n_mails / n_all AS mail_share
FROM counts JOIN totals USING (source_mail)
QUALIFY host_no <= 5
