-- uses: refresh_redirects
-- The redirect table once the new short links are resolved.
FROM redirects
UNION ALL
SELECT url, final_url, TIMESTAMP '2100-01-01' FROM refresh_redirects
