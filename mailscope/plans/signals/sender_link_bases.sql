-- Each mail's sender domain, as host, with the base domains that the mail links to.
SELECT source_mail, id, lower(domain_name) AS host, list_sort(list(DISTINCT base)) AS link_bases
FROM (SELECT *, unnest(list_base_domains) AS base FROM formatted_mail)
WHERE domain_name <> '' AND base <> ''
GROUP BY ALL
