WITH numbers AS (
    SELECT DISTINCT run_date, channel, message_id, lower(text) AS lowered,
           [ltrim(regexp_replace(stretch, '[^0-9]', '', 'g'), '0')
            FOR stretch IN regexp_extract_all(text, '[0-9][0-9\t\p{Zs}]{2,}[0-9]')] AS numbers,
           [digits::DOUBLE FOR digits IN numbers IF length(digits) BETWEEN 3 AND 38] AS amounts
    FROM channel_messages
)
SELECT run_date, channel, message_id, amounts[1] AS salary_from, amounts[2] AS salary_to,
       CASE WHEN regexp_matches(lowered, '\$|usd') THEN 'USD'
            WHEN regexp_matches(lowered, '€|eur') THEN 'EUR'
            WHEN regexp_matches(lowered, 'kzt|тг|тенге|₸') THEN 'KZT' END AS salary_currency
FROM numbers
