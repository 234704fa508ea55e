-- Every URL in the redirect table, as a link or as a target.
SELECT unnest([url, final_url]) AS url FROM redirects
