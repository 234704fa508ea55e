-- uses: match_indicators, mail_labels
WITH judged AS (
    SELECT detector, label, EXISTS (
        FROM match_indicators m
        WHERE m.source_mail = l.source_mail AND m.id = l.id AND detector IN (matched_on, 'either')
    ) AS flagged
    FROM (VALUES ('link'), ('sender'), ('either')) detectors (detector)
    LEFT JOIN (FROM mail_labels SEMI JOIN formatted_mail USING (source_mail, id)) l ON true
)
SELECT detector, count(label) FILTER (flagged AND label) AS true_pos,
       count(label) FILTER (flagged AND NOT label) AS false_pos,
       count(label) FILTER (NOT flagged AND label) AS false_neg,
       count(label) FILTER (NOT flagged AND NOT label) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM judged
GROUP BY detector
