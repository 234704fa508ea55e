-- Every landed value with the fields of its JSON object, the last of repeated keys counting.
WITH objects AS (
    SELECT seq, record_content FROM landing_records WHERE try(json_type(record_content)) = 'OBJECT'
), fields AS (
    SELECT seq, key, last(value ORDER BY id) AS value
    FROM objects, json_each(record_content)
    GROUP BY seq, key
)
SELECT l.*, objects.seq IS NOT NULL AS is_object, field
FROM landing_records l
LEFT JOIN objects USING (seq)
LEFT JOIN (SELECT seq, map(list(key), list(value)) AS field FROM fields GROUP BY seq) USING (seq)
