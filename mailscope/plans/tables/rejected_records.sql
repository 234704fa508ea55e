-- uses: landed_values
SELECT seq,
       CASE WHEN coalesce(record_content, '') = '' THEN 'no_content'
            WHEN NOT is_object THEN 'no_object' ELSE 'no_id' END AS reason,
       record_content
FROM landed_values
WHERE (field['id'] ->> '$') IS NULL
