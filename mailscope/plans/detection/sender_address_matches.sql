-- uses: feed_entries
WITH senders AS (
    SELECT DISTINCT source_mail, id, lower(regexp_replace(
        CASE WHEN email_address <> '' THEN email_address WHEN name LIKE '%@%' THEN name END,
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    )) AS sender
    FROM formatted_mail
)
SELECT source_mail, id, sender, count(*) AS n_entries, min(listed_at) AS first_listed_at
FROM senders JOIN feed_entries ON sender = lower(trimmed)
WHERE type = 'email-src' AND sender <> ''
GROUP BY ALL
