-- uses: mail_hosts AS wanted_hosts, host_indicators
SELECT DISTINCT source_mail, id, email_received_on, matched_on, canonical AS host, indicator
FROM wanted_hosts
JOIN host_indicators USING (host)
JOIN (
    SELECT source_mail, id, min(email_received_on) AS email_received_on
    FROM formatted_mail
    GROUP BY ALL
) USING (source_mail, id)
