-- The public suffix and base domain of each host in the table wanted_hosts (host).
WITH hosts AS (
    SELECT DISTINCT host, string_split(rtrim(host, '.'), '.') AS labels
    FROM wanted_hosts
    WHERE host IS NOT NULL
), rules AS (
    SELECT rule LIKE '!%' AS is_exception, string_split(ltrim(rule, '!'), '.') AS parts
    FROM suffix_rules
    WHERE NOT is_private
), best AS (
    SELECT host, coalesce(max(len(parts) - 1) FILTER (is_exception), max(len(parts))) AS n
    FROM hosts JOIN rules ON parts[-1] IN ('*', labels[-1])
    WHERE len(parts) <= len(labels) AND list_bool_and(
        list_transform(parts, lambda part, i: part IN ('*', labels[i - len(parts) - 1]))
    )
    GROUP BY host
)
SELECT host, coalesce(array_to_string(labels[len(labels) - n + 1:], '.'), '') AS public_suffix,
       CASE WHEN n IS NOT NULL THEN coalesce(labels[-n - 1], '')
            WHEN regexp_full_match(rtrim(host, '.'), '([0-9]+\.){3}[0-9]+') THEN rtrim(host, '.')
            ELSE labels[-1] END AS base_domain
FROM hosts LEFT JOIN best USING (host)
