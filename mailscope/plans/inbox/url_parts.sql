-- The host of each URL in the table wanted_urls (url), which the using file must provide first.
SELECT url, regexp_extract(url, '^(?i:https?)://([^/?#]*)', 1) AS authority,
       contains(authority, '[') <> contains(authority, ']') AS is_unreadable,
       string_split(authority, '@')[-1] AS host_and_port,
       CASE WHEN NOT is_unreadable THEN nullif(lower(coalesce(
           regexp_extract_all(host_and_port, '\[([^\]]*)\]', 1)[1],
           split_part(host_and_port, ':', 1)
       )), '') END AS host
FROM (SELECT DISTINCT url FROM wanted_urls)
