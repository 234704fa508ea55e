-- uses: stored_hosts
SELECT host, received::DATE AS received_day, count(DISTINCT (source_mail, id)) AS n_mails,
       count(DISTINCT source_mail) AS n_mailboxes,
       coalesce(sum(n_mails) OVER (
           PARTITION BY host ORDER BY received_day
           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0)::BIGINT AS n_week_before
FROM stored_hosts
WHERE received IS NOT NULL
GROUP BY host, received_day
QUALIFY n_mails >= 3 AND n_mails > n_week_before
