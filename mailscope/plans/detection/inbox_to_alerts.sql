-- uses: polled_mail AS formatted_mail, raise_alerts
FROM raise_alerts
