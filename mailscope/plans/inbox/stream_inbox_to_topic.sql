-- uses: message_records
SELECT r.*
FROM message_records r
JOIN mail_messages USING (source_mail, id)
SEMI JOIN mailboxes USING (source_mail)
WHERE list_contains(label_ids, 'INBOX')
