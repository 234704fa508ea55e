-- uses: parse_envelopes, rejected_messages, resolve_short_urls AS wanted_hosts, host_parts
-- The records of every sound message, under their wire keys.
WITH links AS (
    SELECT source_mail, id, list(resolved_url ORDER BY url_no) AS resolved,
           list(host ORDER BY url_no) FILTER (host IS NOT NULL) AS hosts,
           list(base_domain ORDER BY url_no) FILTER (host IS NOT NULL) AS bases
    FROM wanted_hosts LEFT JOIN host_parts USING (host)
    GROUP BY source_mail, id
), listed AS (
    SELECT e.*, coalesce(resolved, []) AS list_urls,
           coalesce(list_filter(hosts, lambda x, i: list_position(hosts, x) = i), [])
               AS list_url_domains,
           coalesce(list_filter(bases, lambda x, i: list_position(bases, x) = i), [])
               AS list_base_domains
    FROM parse_envelopes e
    ANTI JOIN rejected_messages USING (source_mail, id)
    LEFT JOIN links USING (source_mail, id)
)
SELECT id, name, email_address, username, domain_name, email_recieved_on,
       coalesce(array_to_string(list_urls, ', '), '') AS urls,
       coalesce(array_to_string(list_url_domains, ', '), '') AS url_domains,
       coalesce(array_to_string(list_base_domains, ', '), '') AS base_domains,
       source_mail, list_urls, list_url_domains, list_base_domains
FROM listed
