-- uses: feed_entries
SELECT indicator, count(*) AS n_entries, min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at
FROM feed_entries
WHERE indicator IS NOT NULL
GROUP BY indicator
