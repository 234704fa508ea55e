-- uses: feed_entries, stored_hosts
WITH numbers AS (
    SELECT text, [try_cast(n AS BIGINT) FOR n IN regexp_split_to_array(text, '[./]')] AS part
    FROM (SELECT host AS text FROM stored_hosts UNION SELECT trimmed FROM feed_entries)
    WHERE regexp_full_match(text, '([0-9]{1,3}\.){3}[0-9]{1,3}(/[0-9]{1,2})?')
), addresses AS (
    SELECT text, ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4] AS number,
           32 - coalesce(part[5], 32) AS free_bits
    FROM numbers
    WHERE list_max(part) <= 255 AND free_bits >= 0
)
SELECT DISTINCT source_mail, id, host, block.text AS ip_block
FROM stored_hosts
JOIN addresses address ON address.text = host AND host NOT LIKE '%/%'
JOIN addresses block ON address.number >> block.free_bits = block.number >> block.free_bits
WHERE block.text IN (SELECT trimmed FROM feed_entries WHERE type = 'ip-dst')
