-- uses: landed_records
SELECT * EXCLUDE (seq, loaded_at, record_content, all_values, received)
FROM landed_records
QUALIFY seq = max(seq) OVER (PARTITION BY id)
