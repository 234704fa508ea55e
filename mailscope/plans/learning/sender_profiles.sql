-- uses: stored_mail
-- The counts by which senders are clustered.
SELECT sender, count(DISTINCT (source_mail, id)) AS n_mails,
       count(DISTINCT source_mail) AS n_mailboxes,
       len(list_distinct(flatten(list(list_urls)))) AS n_urls,
       len(list_distinct(flatten(list(list_url_domains)))) AS n_hosts
FROM stored_mail
WHERE sender IS NOT NULL
GROUP BY sender
