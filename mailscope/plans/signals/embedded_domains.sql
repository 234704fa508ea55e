-- uses: canonical_hosts AS wanted_hosts, host_parts
WITH links AS (
    SELECT source_mail, id, host, base_domain || '.' || public_suffix AS real_domain
    FROM wanted_hosts JOIN host_parts USING (host)
    WHERE base_domain <> '' AND public_suffix <> ''
), hosts AS (
    SELECT host, real_domain, count(*) AS host_mails FROM links GROUP BY ALL
), sites AS (
    SELECT real_domain AS imitated, count(DISTINCT (source_mail, id)) AS imitated_mails
    FROM links
    GROUP BY ALL
)
SELECT host, real_domain, imitated, host_mails, imitated_mails
FROM hosts JOIN sites ON contains('.' || left(host, -len(real_domain)), '.' || imitated || '.')
WHERE imitated <> real_domain AND imitated_mails >= 5 * host_mails
