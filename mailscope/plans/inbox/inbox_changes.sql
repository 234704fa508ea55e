-- uses: inbox_counts, listed_ids
WITH polls AS (
    SELECT source_mail, polled_at,
           lag(polled_at) OVER (PARTITION BY source_mail ORDER BY polled_at) AS previous_polled_at
    FROM inbox_counts
    WHERE is_complete
), later AS (
    SELECT p.*, id FROM polls p JOIN listed_ids USING (source_mail, polled_at)
), earlier AS (
    SELECT p.*, id
    FROM polls p
    JOIN listed_ids l ON l.source_mail = p.source_mail AND l.polled_at = p.previous_polled_at
)
SELECT source_mail, polled_at, id, 'added' AS change_type, previous_polled_at
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT source_mail, polled_at, id, 'removed', previous_polled_at
FROM (FROM earlier EXCEPT FROM later)
