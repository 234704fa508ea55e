-- The formatted table, with its receive time where that is a real one, and its sender.
SELECT *,
       CASE WHEN strftime(try_cast(email_received_on AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                 = email_received_on AND email_received_on >= '0001' AND len(email_received_on) = 19
            THEN try_cast(email_received_on AS TIMESTAMP) END AS received,
       lower(nullif(email_address, '')) AS sender
FROM formatted_mail
