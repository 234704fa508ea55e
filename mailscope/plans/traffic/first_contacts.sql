-- uses: stored_mail
WITH used AS (
    SELECT *, first(id) OVER (PARTITION BY source_mail, sender ORDER BY received, id) AS first_id
    FROM stored_mail
    WHERE sender IS NOT NULL AND received IS NOT NULL
)
SELECT source_mail, sender, first_id, min(email_received_on) AS first_received_on,
       count(*) FILTER (id = first_id AND list_count(list_urls) > 0) > 0 AS first_has_links,
       count(DISTINCT id) AS n_mails
FROM used
GROUP BY source_mail, sender, first_id
