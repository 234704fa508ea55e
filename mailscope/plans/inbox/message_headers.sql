-- uses: distinct_messages
-- Every header of every message, with its place.
SELECT source_mail, id, received_at, header_no::INTEGER AS header_no,
       h.name AS header, h.value AS value
FROM (
    SELECT *, unnest(payload.headers) AS h, generate_subscripts(payload.headers, 1) AS header_no
    FROM distinct_messages
)
