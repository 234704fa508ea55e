-- uses: list_message_ids
SELECT source_mail, id, n_polls, last_polled_at
FROM list_message_ids ANTI JOIN mail_messages USING (source_mail, id)
