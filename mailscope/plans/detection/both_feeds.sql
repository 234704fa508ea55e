FROM threat_feed UNION ALL FROM partner_feed
