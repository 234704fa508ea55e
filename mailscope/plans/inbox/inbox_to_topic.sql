-- uses: message_records, listed_ids
FROM message_records
SEMI JOIN mailboxes USING (source_mail)
SEMI JOIN listed_ids USING (source_mail, id)
