-- uses: relevant_messages
SELECT channel,
       count(DISTINCT run_date) AS runs,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (text <> '') AS with_text,
       count(DISTINCT message_id) FILTER (len(m.keywords) > 0) AS relevant,
       count(DISTINCT message_id) FILTER (recency IS NOT NULL) AS collected,
       relevant - collected AS lost_to_limit
FROM message_keywords m
LEFT JOIN relevant_messages USING (run_date, channel, message_id)
GROUP BY channel
