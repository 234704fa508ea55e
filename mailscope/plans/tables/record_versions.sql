-- uses: landed_records, stream_drop_repeats
WITH numbered AS (
    SELECT *, count(change_type) OVER (PARTITION BY id ORDER BY seq)::INTEGER AS version_no
    FROM landed_records LEFT JOIN stream_drop_repeats USING (id, seq)
)
SELECT id, version_no, min(seq) AS first_seq, arg_min(loaded_at, seq) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS n_deliveries, email_address, urls
FROM numbered
GROUP BY id, version_no, email_address, urls
