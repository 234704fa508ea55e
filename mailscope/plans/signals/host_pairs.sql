-- uses: stored_hosts
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS n_mails,
           count(DISTINCT (source_mail, id)) OVER () AS n_all
    FROM (SELECT DISTINCT source_mail, id, host FROM stored_hosts)
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS n_both, a.n_mails AS n_a, b.n_mails AS n_b,
       n_both * a.n_all / (n_a * n_b) AS lift
FROM links a JOIN links b USING (source_mail, id)
WHERE a.host < b.host
GROUP BY a.host, b.host, a.n_mails, b.n_mails, a.n_all
HAVING n_both >= 2
