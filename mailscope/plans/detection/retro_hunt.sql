-- uses: match_indicators, load_indicators, stored_mail
SELECT *, (epoch_us(known_at) - epoch_us(received_at)) // 1000000 AS blind_seconds
FROM (
    SELECT DISTINCT ON (source_mail, id) source_mail, id, indicator,
           received - INTERVAL 330 MINUTE AS received_at, first_listed_at AS known_at
    FROM match_indicators
    JOIN load_indicators USING (indicator)
    JOIN stored_mail USING (source_mail, id, email_received_on)
    ORDER BY first_listed_at, indicator
)
WHERE known_at > received_at
