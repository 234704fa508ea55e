-- uses: stored_hosts
-- Who links where.
SELECT DISTINCT sender, host FROM stored_hosts WHERE sender IS NOT NULL
