-- uses: landed_hosts, stored_hosts
SELECT DISTINCT ON (host) host, seq, loaded_at, id, source_mail
FROM landed_hosts ANTI JOIN stored_hosts USING (host)
WHERE matched_on = 'link'
ORDER BY seq
