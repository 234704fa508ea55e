-- uses: distinct_messages
WITH chosen AS (
    SELECT source_mail, id,
           [rtrim(data, '=') FOR data IN if(
               payload.parts IS NULL,
               [payload.body.data],
               [p.body.data FOR p IN payload.parts IF p.mime_type IN ('text/plain', 'text/html')]
           ) IF data IS NOT NULL] AS pieces
    FROM distinct_messages
), decoded AS (
    SELECT *, regexp_full_match(piece, '[A-Za-z0-9_-]*') AND len(piece) % 4 <> 1 AS is_base64,
           try(decode(from_base64(
               translate(piece, '-_', '+/') || repeat('=', (4 - len(piece) % 4) % 4)
           ))) AS text
    FROM (
        SELECT source_mail, id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
        FROM chosen
    )
), joined AS (
    SELECT source_mail, id, string_agg(text, '' ORDER BY piece_no) AS whole,
           CASE WHEN NOT bool_and(is_base64) THEN 'bad_base64'
                WHEN count(text) < count(*) THEN 'bad_utf8' END AS fault
    FROM decoded
    GROUP BY source_mail, id
)
SELECT source_mail, id, len(pieces)::INTEGER AS n_pieces,
       CASE WHEN fault IS NULL THEN coalesce(whole, '') END AS body, fault
FROM chosen LEFT JOIN joined USING (source_mail, id)
