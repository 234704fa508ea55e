-- uses: distinct_messages, latest_checks
-- The resolved links of all text pieces: as the link itself, and as the url that it opens.
WITH level_1 AS (SELECT source_mail, id, unnest(payload.parts) AS part FROM distinct_messages),
level_2 AS (SELECT source_mail, id, unnest(part.parts) AS part FROM level_1),
level_3 AS (SELECT source_mail, id, unnest(part.parts) AS part FROM level_2),
pieces AS (
    SELECT source_mail, id, rtrim(data, '=') AS piece
    FROM (
        SELECT source_mail, id, 'text/plain' AS mime_type, payload.body.data FROM distinct_messages
        UNION ALL SELECT source_mail, id, part.mime_type, part.body.data FROM level_1
        UNION ALL SELECT source_mail, id, part.mime_type, part.body.data FROM level_2
        UNION ALL SELECT source_mail, id, part.mime_type, part.body.data FROM level_3
    )
    WHERE lower(mime_type) IN ('text/plain', 'text/html')
), texts AS (
    SELECT source_mail, id, decode(try(from_base64(
        translate(piece, '-_', '+/') || repeat('=', (4 - len(piece) % 4) % 4)
    )), 'replace') AS text
    FROM pieces
    WHERE regexp_full_match(piece, '[A-Za-z0-9_-]*') AND len(piece) % 4 <> 1
), found AS (
    SELECT source_mail, id, rtrim(replace(unnest(
        regexp_extract_all(text, '(?i:https?://|www\.)[^\t-\r\x1c-\x1f\x{85}\p{Z}<>,"]+')
    ), '&amp;', '&'), '.:;''!?)]') AS url
    FROM texts
)
SELECT DISTINCT source_mail, id, coalesce(final_url, found.url) AS link,
       if(link ILIKE 'www.%', 'http://' || link, link) AS url
FROM found LEFT JOIN latest_checks USING (url)
