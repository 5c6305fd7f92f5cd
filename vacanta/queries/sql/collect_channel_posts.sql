-- uses: channel_postings
SELECT * EXCLUDE (channel, message_id) FROM channel_postings
