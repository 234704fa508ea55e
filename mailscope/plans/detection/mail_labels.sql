-- Each mail's latest decided verdict. Phishing wins ties.
SELECT DISTINCT ON (source_mail, id) source_mail, id, is_phishing AS label, reviewed_at
FROM mail_verdicts
WHERE is_phishing IS NOT NULL
ORDER BY reviewed_at DESC, is_phishing DESC
