-- uses: stored_hosts
-- Each stored mail's link hosts, in lower case and without trailing dots.
SELECT DISTINCT source_mail, id, rtrim(lower(host), '.') AS host FROM stored_hosts
