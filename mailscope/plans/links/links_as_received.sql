-- uses: resolve_short_urls, distinct_messages
SELECT source_mail, id, url, received_at,
       arg_max(final_url, checked_at) FILTER (checked_at <= received_at) AS target_then,
       arg_max(final_url, checked_at) AS target_now,
       coalesce(target_then <> target_now, false) AS has_changed
FROM resolve_short_urls
JOIN distinct_messages USING (source_mail, id)
LEFT JOIN (FROM redirects WHERE final_url IS NOT NULL) USING (url)
WHERE is_short AND received_at IS NOT NULL
GROUP BY source_mail, id, url, received_at
