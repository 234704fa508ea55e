-- uses: feed_entries
WITH listings AS (
    SELECT provider, indicator, min(listed_at) AS listed_at,
           count(*) OVER (PARTITION BY provider) AS n_listed
    FROM feed_entries
    WHERE indicator IS NOT NULL
    GROUP BY provider, indicator
)
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS n_shared,
       n_shared / (a.n_listed + b.n_listed - n_shared) AS jaccard,
       count(*) FILTER (a.listed_at < b.listed_at) AS n_a_first,
       count(*) FILTER (b.listed_at < a.listed_at) AS n_b_first
FROM listings a JOIN listings b ON a.indicator = b.indicator AND a.provider < b.provider
GROUP BY a.provider, b.provider, a.n_listed, b.n_listed
