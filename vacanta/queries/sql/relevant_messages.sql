-- uses: message_keywords
SELECT run_date, channel, message_id,
       row_number() OVER (PARTITION BY run_date, channel ORDER BY message_id DESC)::INT AS recency,
       keywords
FROM message_keywords
QUALIFY recency <= 100 AND len(keywords) > 0
