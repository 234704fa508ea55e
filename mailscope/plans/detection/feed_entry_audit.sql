-- uses: feed_entries, load_indicators
SELECT entry_id, indicator,
       CASE WHEN type NOT IN ('domain', 'hostname', 'url') THEN 'other_type'
            WHEN indicator IS NULL THEN 'blank'
            WHEN indicator IN (SELECT rule FROM suffix_rules) THEN 'public_suffix'
            WHEN NOT regexp_full_match(
                indicator, '([\w-]|[^[:ascii:]])+(\.([\w-]|[^[:ascii:]])+)+'
            ) THEN 'malformed'
            WHEN EXISTS (
                FROM load_indicators i WHERE ends_with(e.indicator, '.' || i.indicator)
            ) THEN 'covered'
            ELSE 'ok' END AS finding
FROM feed_entries e
