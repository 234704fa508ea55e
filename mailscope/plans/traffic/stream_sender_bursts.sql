-- uses: landed_records
WITH sendings AS (
    SELECT lower(email_address) AS sender, received, source_mail, id,
           received - lag(received) OVER (PARTITION BY sender ORDER BY received) AS gap
    FROM landed_records
    WHERE email_address <> '' AND source_mail IS NOT NULL AND received IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY sender ORDER BY received) AS burst_no
    FROM sendings
)
SELECT sender, min(received) AS burst_start, max(received) AS burst_end,
       count(DISTINCT id) AS n_mails, count(DISTINCT source_mail) AS n_mailboxes
FROM numbered
GROUP BY sender, burst_no
HAVING n_mailboxes >= 2
