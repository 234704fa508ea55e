-- uses: message_records
SELECT * RENAME (email_recieved_on AS email_received_on, base_domains AS base_domain)
FROM message_records
