-- uses: stored_mail AS mail_rows, link_combinations
FROM link_combinations
