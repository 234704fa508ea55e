-- The flattened form of the table mail_rows, which the using file must provide first.
SELECT DISTINCT id, name, email_address, username, domain_name, source_mail, email_received_on,
       u.url AS urls, h.host AS url_domains, b.base AS base_domain
FROM mail_rows, unnest(list_urls) u (url), unnest(list_url_domains) h (host),
     unnest(list_base_domains) b (base)
