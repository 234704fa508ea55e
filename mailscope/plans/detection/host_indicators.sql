-- uses: load_indicators
-- Each host of the table wanted_hosts (host) with every indicator that it falls under.
SELECT host, canonical, indicator
FROM (SELECT DISTINCT host, rtrim(lower(host), '.') AS canonical FROM wanted_hosts)
JOIN load_indicators ON ends_with('.' || canonical, '.' || indicator)
