-- uses: tolerant_addresses
SELECT source_mail, id, f.email_address AS from_address, f.domain_name AS from_domain,
       r.email_address AS reply_address, r.domain_name AS reply_domain
FROM tolerant_addresses f JOIN tolerant_addresses r USING (source_mail, id)
WHERE f.header = 'from' AND r.header = 'reply-to'
  AND from_domain <> '' AND reply_domain <> '' AND from_domain <> reply_domain
