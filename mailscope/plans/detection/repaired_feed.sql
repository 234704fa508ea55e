-- The feed with its defanged values and domain|ip entries made plain.
SELECT * EXCLUDE (plain) REPLACE (
    if(type = 'domain|ip', 'domain', type) AS type,
    if(type = 'domain|ip', split_part(plain, '|', 1), plain) AS value
)
FROM (
    SELECT *, regexp_replace(lower(value), '\[\.\]|\(\.\)|\{\.\}|\[dot\]|\(dot\)', '.', 'g')
                  .replace('[://]', '://').replace('[:]', ':') AS plain
    FROM threat_feed
)
