-- uses: both_feeds AS threat_feed, match_indicators, repaired_matches
FROM repaired_matches ANTI JOIN match_indicators USING (source_mail, id)
