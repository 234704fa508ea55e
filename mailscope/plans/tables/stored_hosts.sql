-- uses: stored_mail
-- One row per stored row and non-null link host.
FROM (
    SELECT source_mail, id, sender, received, unnest(list_url_domains) AS host FROM stored_mail
)
WHERE host IS NOT NULL
