-- uses: resolve_short_urls, listed_urls
SELECT source_mail, id, r.url, resolved_url, host, indicator
FROM resolve_short_urls r JOIN listed_urls l ON l.url = resolved_url
WHERE r.url NOT IN (SELECT url FROM listed_urls)
