SELECT source_mail, id, label_ids, internal_date, len(payload.headers)::INTEGER AS n_headers,
       len(payload.parts)::INTEGER AS n_parts, count(*) AS n_copies
FROM mail_messages SEMI JOIN mailboxes USING (source_mail)
WHERE list_contains(label_ids, 'INBOX')
GROUP BY ALL
