-- uses: redirect_urls AS wanted_urls, url_parts AS wanted_hosts, host_indicators
-- The URLs of the redirect table that have a listed host, with its longest indicator.
SELECT url, arg_max(indicator, len(indicator)) AS indicator
FROM wanted_hosts JOIN host_indicators USING (host)
GROUP BY url
