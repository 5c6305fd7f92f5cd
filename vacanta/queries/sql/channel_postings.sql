-- The raw postings of the channels, each with the message that it came from.
-- uses: relevant_messages, message_headers, message_salaries, message_tags
SELECT channel, message_id, run_date,
       'telegram_' || channel AS source,
       'tg_' || channel || '_' || message_id AS external_id,
       title, company, location, 'Kazakhstan' AS country,
       salary_from, salary_to, salary_currency, remote_type, seniority, skills,
       regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
           AS description,
       'https://chat.example/' || channel || '/' || message_id AS url,
       sent_at AS published_at,
       fetched_at AS collected_at
FROM relevant_messages
JOIN (SELECT DISTINCT * FROM channel_messages) USING (run_date, channel, message_id)
JOIN message_headers USING (run_date, channel, message_id)
JOIN message_salaries USING (run_date, channel, message_id)
JOIN message_tags USING (run_date, channel, message_id)
