-- The link hosts and sender domains of the stored mail.
SELECT source_mail, id, 'link' AS matched_on, unnest(list_url_domains) AS host FROM formatted_mail
UNION
SELECT source_mail, id, 'sender', domain_name FROM formatted_mail
