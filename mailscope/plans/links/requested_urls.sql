-- uses: extract_urls
-- Every URL that following a link can come to.
SELECT url FROM extract_urls UNION SELECT next_url FROM http_hops
