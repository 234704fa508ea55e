-- Every id on every listing page.
SELECT *
FROM (
    SELECT source_mail, polled_at, unnest(messages).id AS id,
           coalesce(next_page_token, '') = '' AS on_last_page
    FROM listing_pages
)
WHERE id IS NOT NULL
