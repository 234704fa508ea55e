-- uses: landed_records
WITH winners AS (
    FROM landed_records QUALIFY seq = max(seq) OVER (PARTITION BY id)
), compared AS (
    SELECT w.id, seq, count(f.id) AS n_stored, list_sort(list_distinct(flatten(list([
        key FOR key IN json_keys(to_json(f))
        IF f.id IS NOT NULL AND (to_json(f) -> key) IS DISTINCT FROM (to_json(w) -> key)
    ])))) AS changed_columns
    FROM winners w LEFT JOIN formatted_mail f ON f.id = w.id
    GROUP BY w.id, seq
)
SELECT id, seq,
       CASE WHEN n_stored = 0 THEN 'insert'
            WHEN len(changed_columns) > 0 THEN 'update' ELSE 'unchanged' END AS change_type,
       n_stored, changed_columns
FROM compared
