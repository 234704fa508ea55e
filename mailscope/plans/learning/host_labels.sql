-- uses: stored_hosts AS wanted_hosts, host_indicators
-- Every link host with whether it is listed, and whether it is held out of training.
SELECT host, host IN (SELECT host FROM host_indicators) AS label,
       (min(received) >= '2024-03-08') IS TRUE AS held_out
FROM wanted_hosts
GROUP BY host
