-- uses: listed_urls
WITH checks AS (
    SELECT url, checked_at, lag(checked_at) OVER in_order AS previous_checked_at,
           lag(final_url) OVER in_order AS old_url, final_url AS new_url
    FROM (SELECT DISTINCT * FROM redirects WHERE final_url IS NOT NULL)
    WINDOW in_order AS (PARTITION BY url ORDER BY checked_at)
)
SELECT *, new_url IN (SELECT url FROM listed_urls)
          AND old_url NOT IN (SELECT url FROM listed_urls) AS turned_bad
FROM checks
WHERE old_url <> new_url
