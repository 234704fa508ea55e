-- uses: mail_hosts AS wanted_hosts, host_indicators
WITH links AS (
    SELECT source_mail, id, rtrim(lower(domain_name), '.') AS sender_domain,
           unnest(list_append(list_url_domains, NULL)) AS host
    FROM formatted_mail
)
SELECT sender_domain, count(DISTINCT (source_mail, id)) AS n_mails,
       count(DISTINCT source_mail) AS n_mailboxes,
       count(DISTINCT (source_mail, id)) FILTER (host IN (SELECT host FROM host_indicators))
           AS n_bad_mails,
       count(DISTINCT (source_mail, id)) FILTER (host IN (SELECT host FROM host_indicators))
           / n_mails AS bad_share,
       sender_domain IN (SELECT canonical FROM host_indicators) AS is_listed
FROM links
WHERE sender_domain <> ''
GROUP BY sender_domain
