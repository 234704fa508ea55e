SELECT seq, record_content, loaded_at, loaded_at::DATE AS load_day FROM landing_records
