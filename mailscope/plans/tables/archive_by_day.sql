-- uses: landed_records, stored_mail
WITH fates AS (
    SELECT received, 'incoming' AS fate
    FROM landed_records
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
    UNION ALL
    SELECT received, if(id IN (SELECT id FROM landed_records), 'replaced', 'kept') FROM stored_mail
)
SELECT coalesce(strftime(received, '%Y-%m-%d'), 'unknown') AS received_day,
       count(*) FILTER (fate <> 'replaced') AS n_rows,
       count(*) FILTER (fate = 'incoming') AS n_incoming,
       count(*) FILTER (fate = 'replaced') AS n_replaced
FROM fates
GROUP BY received_day
HAVING n_rows > 0
