WITH owners (table_name, source_mail) AS (
    SELECT unnest(['formatted_mail', 'mail_messages', 'listing_pages', 'sent_alerts']), NULL
    UNION ALL SELECT 'formatted_mail', source_mail FROM formatted_mail
    UNION ALL SELECT 'mail_messages', source_mail FROM mail_messages
    UNION ALL SELECT 'listing_pages', source_mail FROM listing_pages
    UNION ALL SELECT 'sent_alerts', source_mail FROM sent_alerts
)
SELECT table_name, count(source_mail) FILTER (NOT is_kept) AS n_deleted,
       count(DISTINCT source_mail) FILTER (NOT is_kept) AS n_mailboxes,
       count(source_mail) FILTER (is_kept) AS n_kept
FROM (SELECT *, source_mail IN (SELECT source_mail FROM mailboxes) AS is_kept FROM owners)
GROUP BY table_name
