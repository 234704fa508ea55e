-- Each link's latest check, successful or not.
SELECT DISTINCT ON (url) url, final_url FROM redirects ORDER BY checked_at DESC
