-- uses: stream_merge_formatted AS mail_rows, link_combinations
FROM link_combinations
