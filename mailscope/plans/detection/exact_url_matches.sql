-- uses: stored_urls
WITH pages AS (
    SELECT url,
           regexp_extract(
               regexp_replace(url, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
               '^(?:[A-Za-z]+://)?([^/?#]*)([^?#]*)', ['authority', 'path']
           ) AS part,
           nullif(rtrim(lower(part['authority']) || part['path'], '/'), '') AS page
    FROM (SELECT url FROM stored_urls UNION SELECT value FROM threat_feed)
), reported AS (
    SELECT page, count(DISTINCT entry_id) AS n_entries, min(listed_at) AS first_listed_at
    FROM threat_feed JOIN pages ON url = value
    WHERE type = 'url'
    GROUP BY page
)
SELECT source_mail, id, url, page, n_entries, first_listed_at
FROM stored_urls JOIN pages USING (url) JOIN reported USING (page)
