-- uses: decode_bodies
WITH found AS (
    SELECT source_mail, id,
           regexp_extract_all(body, '(?:https?://|www\.)[^\t-\r\x1c-\x1f\x{85}\p{Z}<>,"]+') AS urls
    FROM decode_bodies
)
SELECT source_mail, id,
       row_number() OVER (PARTITION BY source_mail, id ORDER BY min(place))::INTEGER AS url_no,
       url, count(*) AS n_occurrences
FROM (SELECT source_mail, id, unnest(urls) AS url, generate_subscripts(urls, 1) AS place FROM found)
GROUP BY source_mail, id, url
