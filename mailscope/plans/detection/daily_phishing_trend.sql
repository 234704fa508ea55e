-- uses: match_indicators, stored_mail
WITH mails AS (
    SELECT source_mail, id, min(received)::DATE AS received_day, count(indicator) > 0 AS is_matched
    FROM stored_mail LEFT JOIN match_indicators USING (source_mail, id)
    GROUP BY source_mail, id
)
SELECT received_day, count(*) AS n_mails, count(*) FILTER (is_matched) AS n_matched,
       count(DISTINCT source_mail) FILTER (is_matched) AS n_mailboxes_hit,
       sum(n_matched) OVER week / sum(n_mails) OVER week AS week_share
FROM mails
WHERE received_day IS NOT NULL
GROUP BY received_day
WINDOW week AS (ORDER BY received_day RANGE INTERVAL 6 DAY PRECEDING)
