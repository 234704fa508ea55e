-- uses: match_indicators
WITH matched AS (SELECT DISTINCT source_mail, id, true AS is_matched FROM match_indicators),
stored AS (SELECT DISTINCT source_mail, id, true AS is_stored FROM formatted_mail)
SELECT source_mail, id,
       CASE WHEN count(sent_at) = 0 THEN 'missing'
            WHEN is_stored IS NULL THEN 'not_stored'
            WHEN is_matched IS NULL THEN 'unfounded'
            WHEN count(DISTINCT sent_at) > 1 THEN 'repeated' ELSE 'ok' END AS finding,
       count(DISTINCT sent_at) AS n_sent, min(sent_at) AS first_sent_at
FROM matched FULL JOIN sent_alerts USING (source_mail, id) LEFT JOIN stored USING (source_mail, id)
GROUP BY source_mail, id, is_stored, is_matched
