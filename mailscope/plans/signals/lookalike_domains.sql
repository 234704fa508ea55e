WITH names AS (
    SELECT name, count(DISTINCT (source_mail, id)) AS n_mails
    FROM (SELECT source_mail, id, lower(unnest(list_base_domains)) AS name FROM formatted_mail)
    WHERE len(name) >= 6 AND NOT contains(name, '.')
    GROUP BY name
), near AS (
    -- levenshtein counts bytes, of which a character has up to four.
    SELECT a.name AS lookalike, b.name AS imitated, a.n_mails AS lookalike_mails,
           b.n_mails AS imitated_mails
    FROM names a JOIN names b ON b.n_mails >= 5 * a.n_mails
    WHERE abs(len(a.name) - len(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
)
FROM near
WHERE list_bool_or([
    left(lookalike, n) = left(imitated, n)
    AND lookalike[n + 1 + (len(lookalike) >= len(imitated))::INTEGER:]
        = imitated[n + 1 + (len(imitated) >= len(lookalike))::INTEGER:]
    FOR n IN range(len(imitated) + 1)
])
