-- uses: clean_links, clean_senders
-- The link hosts and sender domain of every raw message, by the tolerant rules.
SELECT source_mail, id, false AS is_sender, host FROM clean_links
UNION
SELECT source_mail, id, true, domain_name FROM clean_senders
