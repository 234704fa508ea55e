-- uses: stream_inbox_to_topic
-- Every record that the stream publishes, whether or not the merge keeps it.
SELECT * RENAME (email_recieved_on AS email_received_on) FROM stream_inbox_to_topic
