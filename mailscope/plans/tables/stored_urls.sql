-- Each stored mail's distinct non-null URLs.
SELECT DISTINCT * FROM (SELECT source_mail, id, unnest(list_urls) AS url FROM formatted_mail)
WHERE url IS NOT NULL
