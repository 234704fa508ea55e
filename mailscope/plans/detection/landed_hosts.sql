-- uses: landed_records
-- The link hosts and sender domain of every landed record.
FROM (
    SELECT source_mail, id, seq, loaded_at, received, 'link' AS matched_on,
           unnest(list_url_domains) AS host
    FROM landed_records
    UNION
    SELECT source_mail, id, seq, loaded_at, received, 'sender', domain_name FROM landed_records
)
WHERE host IS NOT NULL
