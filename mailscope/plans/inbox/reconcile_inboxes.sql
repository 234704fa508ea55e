-- uses: list_message_ids, failed_fetches, rejected_messages, inbox_to_topic, polled_mail AS mail_rows, link_combinations
SELECT source_mail, id,
       CASE WHEN failed_fetches.id IS NOT NULL THEN 'not_fetched'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN published.n IS NULL THEN 'no_sender'
            WHEN mail_rows.id IS NULL THEN 'displaced'
            WHEN flat.n IS NULL THEN 'formatted_only' ELSE 'flattened' END AS outcome,
       coalesce(published.n, 0) AS n_published, coalesce(flat.n, 0) AS n_flattened
FROM list_message_ids
SEMI JOIN mailboxes USING (source_mail)
LEFT JOIN failed_fetches USING (source_mail, id)
LEFT JOIN rejected_messages USING (source_mail, id)
LEFT JOIN mail_rows USING (source_mail, id)
LEFT JOIN (SELECT source_mail, id, count(*) AS n FROM inbox_to_topic GROUP BY ALL) published
    USING (source_mail, id)
LEFT JOIN (SELECT source_mail, id, count(*) AS n FROM link_combinations GROUP BY ALL) flat
    USING (source_mail, id)
