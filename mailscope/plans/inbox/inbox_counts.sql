SELECT source_mail, polled_at, count(*) AS n_pages,
       sum(coalesce(result_size_estimate, 0))::BIGINT AS estimated_total,
       len(list_distinct(flatten(list(list_transform(messages, lambda m: m.id))))) AS n_listed,
       list(page_no::BIGINT ORDER BY page_no) = range(1, count(*) + 1)
           AND last(coalesce(next_page_token, '') ORDER BY page_no) = '' AS is_complete
FROM (SELECT DISTINCT * FROM listing_pages)
GROUP BY source_mail, polled_at
