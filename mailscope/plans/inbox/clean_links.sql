-- uses: tolerant_urls AS wanted_urls, url_parts
SELECT source_mail, id, link AS url, host
FROM wanted_urls JOIN url_parts USING (url)
WHERE host IS NOT NULL
