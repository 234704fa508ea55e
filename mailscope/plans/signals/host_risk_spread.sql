-- uses: sender_hosts AS wanted_hosts, host_indicators
WITH RECURSIVE edges AS (
    SELECT *, host IN (SELECT host FROM host_indicators) AS is_listed FROM wanted_hosts
), risks (step, host, is_listed, risk) AS (
    SELECT DISTINCT 0, host, is_listed, is_listed::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, host, is_listed, if(is_listed, 1, 0.85 * avg(risk))
    FROM (SELECT step, sender, avg(risk) AS risk FROM risks JOIN edges USING (host) GROUP BY ALL)
    JOIN edges USING (sender)
    WHERE step < 10
    GROUP BY step, host, is_listed
)
SELECT host, is_listed, risk FROM risks WHERE step = 10
