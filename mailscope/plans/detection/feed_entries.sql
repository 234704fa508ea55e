-- Every feed entry once, with its trimmed value and the indicator that it gives, if any.
SELECT DISTINCT *,
       regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed,
       nullif(rtrim(CASE
           WHEN type IN ('domain', 'hostname') THEN lower(trimmed)
           WHEN type = 'url'
               THEN regexp_extract(lower(trimmed), '^(?:[a-z]+://)?(?:[^/?#]*@)?([^/?#:]*)', 1)
       END, '.'), '') AS indicator
FROM threat_feed
