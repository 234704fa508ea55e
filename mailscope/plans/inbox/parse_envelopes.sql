-- uses: message_headers
WITH halves AS (
    SELECT *, string_split(value, '<') AS half,
           '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$' AS outer_space
    FROM message_headers
    WHERE header = 'From'
), parsed AS (
    SELECT *, if(len(half) = 2, half[1], regexp_replace(value, outer_space, '', 'g')) AS name,
           regexp_replace(replace(coalesce(half[2], ''), '>', ''), outer_space, '', 'g')
               AS email_address,
           string_split(email_address, '@') AS side
    FROM halves
    WHERE len(half) <= 2
)
SELECT source_mail, id, header_no, name, email_address,
       if(len(side) = 2, side[1], '') AS username, coalesce(side[2], '') AS domain_name,
       strftime(received_at + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS email_recieved_on
FROM parsed
WHERE len(side) <= 2
