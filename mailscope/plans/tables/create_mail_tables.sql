WITH cells AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM formatted_mail)
    UNPIVOT (n_filled FOR column_name IN (*))
), layouts (table_name, names) AS (
    VALUES ('formatted', ['id', 'name', 'email_address', 'username', 'domain_name',
                          'email_received_on', 'urls', 'url_domains', 'base_domain', 'source_mail',
                          'list_urls', 'list_url_domains', 'list_base_domains']),
           ('flattened', ['id', 'name', 'email_address', 'username', 'domain_name', 'source_mail',
                          'email_received_on', 'urls', 'url_domains', 'base_domain'])
)
SELECT table_name, list_position(names, column_name) AS column_no, column_name,
       if(column_name LIKE 'list%', 'array<string>', 'string') AS data_type,
       if(table_name = 'formatted', (SELECT count(*) FROM formatted_mail), 0) AS n_rows,
       if(table_name = 'formatted', n_filled, 0) AS n_filled
FROM layouts JOIN cells ON list_contains(names, column_name)
