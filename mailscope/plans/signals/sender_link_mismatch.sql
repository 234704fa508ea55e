-- uses: sender_link_bases AS wanted_hosts, host_parts
SELECT source_mail, id, host AS sender_domain, base_domain AS sender_base, link_bases
FROM wanted_hosts JOIN host_parts USING (host)
WHERE NOT list_contains(link_bases, base_domain)
