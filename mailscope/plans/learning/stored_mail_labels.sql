-- uses: mail_labels
-- Every stored mail with its label, and whether that is held out of training.
SELECT DISTINCT source_mail, id, label, (reviewed_at >= '2024-03-08') IS TRUE AS held_out
FROM formatted_mail LEFT JOIN mail_labels USING (source_mail, id)
