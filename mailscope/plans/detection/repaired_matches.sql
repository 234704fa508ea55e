-- uses: repaired_feed AS threat_feed, match_indicators, load_indicators
SELECT source_mail, id, matched_on, host, indicator, first_listed_at
FROM match_indicators JOIN load_indicators USING (indicator)
