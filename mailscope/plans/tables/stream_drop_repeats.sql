-- uses: landed_records
SELECT seq, id, if(row_number() OVER in_order = 1, 'new', 'changed') AS change_type
FROM landed_records
WINDOW in_order AS (PARTITION BY id ORDER BY seq)
QUALIFY all_values IS DISTINCT FROM lag(all_values) OVER in_order
