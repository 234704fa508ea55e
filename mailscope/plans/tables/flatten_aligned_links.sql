-- uses: stored_urls AS wanted_urls, url_parts AS wanted_hosts, host_parts
SELECT source_mail, id, url, host, base_domain
FROM wanted_urls JOIN wanted_hosts USING (url) LEFT JOIN host_parts USING (host)
