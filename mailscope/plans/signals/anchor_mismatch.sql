-- uses: anchor_urls AS wanted_urls, url_parts
SELECT source_mail, id, shown_host, target_host, count(*) AS n_anchors
FROM (
    SELECT source_mail, id, max(host) FILTER (role = 'shown') AS shown_host,
           max(host) FILTER (role = 'target') AS target_host
    FROM wanted_urls JOIN url_parts USING (url)
    GROUP BY source_mail, id, anchor_no
)
WHERE shown_host <> target_host
GROUP BY ALL
