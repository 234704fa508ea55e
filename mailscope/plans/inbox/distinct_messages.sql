-- Each raw message once, with its UTC receive time if it has a valid one.
SELECT DISTINCT ON (source_mail, id) *,
       CASE WHEN regexp_full_match(internal_date, '[0-9]{1,14}')
            THEN epoch_ms(internal_date::BIGINT) END AS received_at
FROM mail_messages
