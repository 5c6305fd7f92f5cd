-- uses: message_keywords, message_headers, message_salaries
SELECT channel, message_id, run_date, title, company, salary_from, salary_to, salary_currency
FROM message_keywords
JOIN message_headers USING (run_date, channel, message_id)
JOIN message_salaries USING (run_date, channel, message_id)
QUALIFY run_date = max(run_date) OVER (PARTITION BY channel, message_id) AND len(keywords) > 0
