WITH RECURSIVE hops AS (
    SELECT *, status_code IN (301, 302, 303, 307, 308) AND next_url <> '' AS redirects
    FROM http_hops
), walk (url, reached, n_hops) AS (
    SELECT url, url, 0 FROM hops
    UNION ALL
    SELECT walk.url, next_url, n_hops + 1
    FROM walk JOIN hops ON hops.url = reached
    WHERE redirects AND n_hops < 30
)
SELECT walk.url,
       CASE WHEN status_code IS NULL THEN 'unreachable'
            WHEN redirects THEN 'too_many' ELSE 'resolved' END AS outcome,
       if(outcome = 'resolved', reached, NULL) AS final_url,
       if(outcome = 'resolved', status_code, NULL) AS final_status, n_hops
FROM walk LEFT JOIN hops ON hops.url = reached
QUALIFY n_hops = max(n_hops) OVER (PARTITION BY walk.url)
