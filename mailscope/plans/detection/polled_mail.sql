-- uses: inbox_to_topic
-- The formatted table after one poll: the smallest record of each id.
SELECT DISTINCT ON (id) * RENAME (email_recieved_on AS email_received_on)
FROM inbox_to_topic
ORDER BY name, email_address, email_recieved_on, urls, source_mail
