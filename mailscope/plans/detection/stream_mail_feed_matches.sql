-- uses: landed_hosts AS wanted_hosts, host_indicators
SELECT DISTINCT id, canonical AS host, indicator
FROM wanted_hosts JOIN host_indicators USING (host)
WHERE matched_on = 'link'
