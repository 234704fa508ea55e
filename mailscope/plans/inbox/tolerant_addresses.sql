-- uses: message_headers
-- The first From and the first Reply-To header of each message, parsed tolerantly.
WITH firsts AS (
    SELECT source_mail, id, lower(header) AS header, arg_min(value, header_no) AS value
    FROM message_headers
    WHERE lower(header) IN ('from', 'reply-to') AND value IS NOT NULL
    GROUP BY ALL
), raw AS (
    SELECT *, string_split(value, '<') AS part,
           CASE WHEN len(part) > 1 THEN array_to_string(part[:-2], '<')
                WHEN contains(value, '@') THEN '' ELSE value END AS raw_name,
           CASE WHEN len(part) > 1 THEN split_part(part[-1], '>', 1)
                WHEN contains(value, '@') THEN value ELSE '' END AS raw_address,
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS outer_space
    FROM firsts
)
SELECT source_mail, id, header,
       regexp_replace(replace(raw_name, '"', ''), outer_space, '', 'g') AS name,
       lower(regexp_replace(raw_address, outer_space, '', 'g')) AS email_address,
       regexp_extract(email_address, '(?s)^(.*)@', 1) AS username,
       regexp_extract(email_address, '@([^@]*)$', 1) AS domain_name
FROM raw
