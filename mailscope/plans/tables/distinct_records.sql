-- uses: landed_records
SELECT * EXCLUDE (seq, loaded_at, record_content, all_values, received),
       count(*) AS n_deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM landed_records
GROUP BY ALL
