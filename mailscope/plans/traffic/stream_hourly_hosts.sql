-- uses: landed_hosts
SELECT date_trunc('hour', received) AS hour_start, host, count(DISTINCT id) AS n_mails
FROM landed_hosts
WHERE matched_on = 'link' AND received IS NOT NULL
GROUP BY ALL
