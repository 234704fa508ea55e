-- uses: match_indicators, feed_entries
SELECT DISTINCT ON (source_mail, id) source_mail, id, entry_id, indicator, listed_at
FROM match_indicators JOIN feed_entries USING (indicator)
ORDER BY entry_id
