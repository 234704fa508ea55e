-- uses: landed_values
-- The landed values that are records, in the columns of the formatted table.
SELECT field['id'] ->> '$' AS id,
       field['name'] ->> '$' AS name,
       field['email_address'] ->> '$' AS email_address,
       field['username'] ->> '$' AS username,
       field['domain_name'] ->> '$' AS domain_name,
       field['email_recieved_on'] ->> '$' AS email_received_on,
       field['urls'] ->> '$' AS urls,
       field['url_domains'] ->> '$' AS url_domains,
       field['base_domains'] ->> '$' AS base_domain,
       field['source_mail'] ->> '$' AS source_mail,
       CASE json_type(field['list_urls'])
           WHEN 'ARRAY' THEN field['list_urls'] ->> '$[*]' END AS list_urls,
       CASE json_type(field['list_url_domains'])
           WHEN 'ARRAY' THEN field['list_url_domains'] ->> '$[*]' END AS list_url_domains,
       CASE json_type(field['list_base_domains'])
           WHEN 'ARRAY' THEN field['list_base_domains'] ->> '$[*]' END AS list_base_domains,
       seq, loaded_at, record_content,
       (id, name, email_address, username, domain_name, email_received_on, urls, url_domains,
        base_domain, source_mail, list_urls, list_url_domains, list_base_domains) AS all_values,
       CASE WHEN strftime(try_cast(email_received_on AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                 = email_received_on AND email_received_on >= '0001' AND len(email_received_on) = 19
            THEN try_cast(email_received_on AS TIMESTAMP) END AS received
FROM landed_values
WHERE (field['id'] ->> '$') IS NOT NULL
