-- uses: resolve_short_urls, follow_redirects
SELECT url, final_url, count(*) AS n_mails
FROM resolve_short_urls ANTI JOIN redirects USING (url) LEFT JOIN follow_redirects USING (url)
WHERE is_short
GROUP BY url, final_url
