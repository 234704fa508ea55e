-- uses: message_headers, decode_bodies, resolved_urls AS wanted_urls, url_parts
WITH bad_urls AS (
    SELECT DISTINCT source_mail, id, 'bad_url' AS url_fault
    FROM wanted_urls JOIN url_parts USING (url)
    WHERE is_unreadable
)
SELECT source_mail, id,
       CASE WHEN bool_or(value IS NULL OR value LIKE '%<%<%') THEN 'bad_from'
            WHEN received_at IS NULL THEN 'bad_date'
            WHEN bool_or(value LIKE '%<%@%@%') THEN 'bad_address'
            ELSE coalesce(fault, url_fault) END AS reason
FROM message_headers
JOIN decode_bodies USING (source_mail, id)
LEFT JOIN bad_urls USING (source_mail, id)
WHERE header = 'From'
GROUP BY source_mail, id, received_at, fault, url_fault
HAVING reason IS NOT NULL
