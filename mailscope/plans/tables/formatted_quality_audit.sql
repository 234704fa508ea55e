-- uses: stored_mail
SELECT check_name, n_failed, n_rows
FROM (
    SELECT count(*) AS n_rows,
           count(*) FILTER (n_with_id > 1) AS repeated_id,
           count(*) FILTER (received IS NULL) AS bad_time,
           count(*) FILTER (coalesce(domain_name, '') = '') AS no_sender_domain,
           count(*) FILTER ((
               list_count(list_urls) = len(list_urls)
               AND list_count(list_url_domains) = len(list_url_domains)
               AND list_count(list_base_domains) = len(list_base_domains)
           ) IS NOT TRUE) AS null_in_lists,
           count(*) FILTER (
               coalesce(urls, '') <> coalesce(array_to_string(list_urls, ', '), '')
           ) AS text_differs,
           count(*) FILTER (
               len(list_urls) > 0
               AND coalesce(len(list_url_domains) * len(list_base_domains), 0) = 0
           ) AS links_not_flattened
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_with_id FROM stored_mail)
)
UNPIVOT (n_failed FOR check_name IN (* EXCLUDE (n_rows)))
