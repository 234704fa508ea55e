-- uses: resolve_short_urls AS wanted_hosts, host_parts
SELECT host, public_suffix, base_domain, count(DISTINCT (source_mail, id)) AS n_mails
FROM wanted_hosts JOIN host_parts USING (host)
GROUP BY ALL
