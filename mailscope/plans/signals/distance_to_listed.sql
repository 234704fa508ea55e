-- uses: sender_hosts, stored_hosts AS wanted_hosts, host_indicators
WITH RECURSIVE reached (host, distance) USING KEY (host) AS (
    SELECT DISTINCT host, 0 FROM host_indicators
    UNION ALL
    SELECT DISTINCT host, distance + 1
    FROM (SELECT DISTINCT sender, distance FROM reached JOIN sender_hosts USING (host))
    JOIN sender_hosts USING (sender)
    ANTI JOIN recurring.reached USING (host)
)
SELECT DISTINCT host, distance FROM wanted_hosts LEFT JOIN reached USING (host)
