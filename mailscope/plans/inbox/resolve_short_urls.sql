-- uses: resolved_urls AS wanted_urls, url_parts
SELECT source_mail, id, url_no, written_url AS url, is_short, w.url AS resolved_url, host
FROM wanted_urls w JOIN url_parts USING (url)
