-- uses: match_indicators, stored_mail
WITH RECURSIVE ties AS (
    SELECT DISTINCT indicator, unnest([[source_mail, id], [sender]]) AS tie
    FROM match_indicators JOIN stored_mail USING (source_mail, id)
), neighbours AS (
    SELECT DISTINCT a.indicator, b.indicator AS neighbour
    FROM ties a JOIN ties b USING (tie)
    WHERE tie[1] IS NOT NULL
), reachable (indicator, other) AS (
    SELECT indicator, indicator FROM ties
    UNION
    SELECT neighbour, other FROM reachable JOIN neighbours USING (indicator) WHERE other < neighbour
)
SELECT source_mail, id, min(other) AS campaign, count(*) OVER (PARTITION BY campaign) AS n_mails,
       count(DISTINCT source_mail) OVER (PARTITION BY campaign) AS n_mailboxes
FROM match_indicators JOIN reachable USING (indicator)
GROUP BY source_mail, id
