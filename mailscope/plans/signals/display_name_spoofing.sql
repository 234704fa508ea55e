WITH uses AS (
    SELECT lower(regexp_replace(
               replace(name, '"', ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
           )) AS display_name,
           lower(domain_name) AS sender_domain, count(DISTINCT (source_mail, id)) AS n_mails,
           count(DISTINCT source_mail) AS n_mailboxes
    FROM formatted_mail
    WHERE display_name <> '' AND sender_domain <> ''
    GROUP BY ALL
)
SELECT *, first(sender_domain) OVER by_use AS usual_domain,
       first(n_mails) OVER by_use AS usual_mails
FROM uses
WINDOW by_use AS (PARTITION BY display_name ORDER BY n_mails DESC, sender_domain)
QUALIFY n_mails < usual_mails
