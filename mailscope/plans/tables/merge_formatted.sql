-- uses: stream_merge_formatted AS winners
FROM formatted_mail ANTI JOIN winners USING (id)
UNION ALL
FROM winners
