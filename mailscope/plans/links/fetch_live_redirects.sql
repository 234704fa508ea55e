-- uses: refresh_redirects, requested_urls AS wanted_urls, url_parts
WITH RECURSIVE answers AS (
    SELECT url, next_url,
           CASE WHEN host IS NULL THEN 'invalid'
                WHEN regexp_full_match(rtrim(host, '.'), concat_ws('|',
                    'localhost', '::1?', '(f[c-f]..|2001:db8):[0-9a-f:]*',
                    '(0|10|127|22[4-9]|2[34]\d|25[0-5])(\.\d+){3}',
                    '(169\.254|172\.(1[6-9]|2\d|3[01])|192\.168|198\.1[89])(\.\d+){2}',
                    '100\.(6[4-9]|[7-9]\d|1[01]\d|12[0-7])(\.\d+){2}',
                    '(192\.0\.[02]|198\.51\.100|203\.0\.113)\.\d+'
                )) THEN 'refused'
                WHEN status_code IS NULL THEN 'unreachable'
                WHEN status_code IN (301, 302, 303, 307, 308) AND next_url <> '' THEN 'too_many'
                ELSE 'resolved' END AS outcome
    FROM url_parts LEFT JOIN http_hops USING (url)
), walk (url, reached, n_hops) AS (
    SELECT url, url, 0 FROM refresh_redirects
    UNION ALL
    SELECT walk.url, next_url, n_hops + 1
    FROM walk JOIN answers ON answers.url = reached
    WHERE outcome = 'too_many' AND n_hops < 30
)
SELECT walk.url, outcome, if(outcome = 'resolved', reached, NULL) AS final_url, n_hops
FROM walk JOIN answers ON answers.url = reached
QUALIFY n_hops = max(n_hops) OVER (PARTITION BY walk.url)
