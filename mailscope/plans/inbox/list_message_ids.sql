-- uses: listed_ids
SELECT source_mail, id, count(DISTINCT polled_at) AS n_polls, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at, bool_or(on_last_page) AS on_last_page
FROM listed_ids
GROUP BY source_mail, id
