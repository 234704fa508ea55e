-- uses: landed_records
SELECT id, seq, loaded_at, record_content, count(*) OVER (PARTITION BY id) - 1 AS n_dropped
FROM landed_records
QUALIFY seq = max(seq) OVER (PARTITION BY id)
