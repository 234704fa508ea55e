-- uses: extract_urls, latest_checks
-- Each message's links, as written_url and as the url that they resolve to.
SELECT source_mail, id, url_no, e.url AS written_url,
       regexp_matches(e.url, 'bit\.ly|goo\.gl|t\.co|amzn\.to|tinyurl\.com|youtu\.be|fkrt\.it')
           AS is_short,
       coalesce(if(is_short, final_url, NULL), e.url) AS url
FROM extract_urls e LEFT JOIN latest_checks USING (url)
