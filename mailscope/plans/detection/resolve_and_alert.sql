-- uses: refreshed_redirects AS redirects, inbox_to_alerts
FROM inbox_to_alerts
