-- uses: decode_bodies
-- Two rows for each HTML anchor: the url that it shows, and the url that it leads to.
WITH anchors AS MATERIALIZED (
    SELECT *, row_number() OVER () AS anchor_no
    FROM (
        SELECT source_mail, id,
               unnest(regexp_extract_all(body, '(?i)<a( [^<>]*)>([^<]*)</a>', 1)) AS attributes,
               unnest(regexp_extract_all(body, '(?i)<a( [^<>]*)>([^<]*)</a>', 2)) AS shown
        FROM decode_bodies
    )
), targeted AS (
    SELECT *, [attribute[7:-2] FOR attribute IN regexp_extract_all(
                  attributes, '[^\s="'']*=(\s*"[^"]*"|\s*''[^'']*''|\S*)'
              ) IF attribute ILIKE 'href="%"'][1] AS target
    FROM anchors
)
SELECT source_mail, id, anchor_no, unnest(['shown', 'target']) AS role,
       regexp_replace(
           unnest([shown, target]), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
       ) AS url
FROM targeted
