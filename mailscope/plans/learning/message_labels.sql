-- uses: mail_labels
-- Every raw message with its label, and whether that is held out of training.
SELECT DISTINCT source_mail, id, label, (reviewed_at >= '2024-04-25') IS TRUE AS held_out
FROM mail_messages LEFT JOIN mail_labels USING (source_mail, id)
