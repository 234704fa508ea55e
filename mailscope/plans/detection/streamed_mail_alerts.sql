-- uses: streamed_mail AS formatted_mail, raise_alerts
-- The alerts of the running chain, each with all indicators that could have raised it.
FROM raise_alerts
