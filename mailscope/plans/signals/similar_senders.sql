-- uses: sender_hosts
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS size FROM sender_hosts QUALIFY size >= 3
)
SELECT a.sender AS sender_a, b.sender AS sender_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.host = b.host AND a.sender < b.sender
GROUP BY a.sender, b.sender, a.size, b.size
HAVING 10 * n_shared >= 7 * (a.size + b.size - n_shared)
