-- uses: batch, exchange_rates
WITH coded AS (
    SELECT *, regexp_replace(upper(salary_currency),
                             '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS code
    FROM batch
), converted AS (
    SELECT seq, if(rates IS NULL, fallback.per_usd, quoted.per_usd) AS rate,
           round(try_cast(salary_from / rate AS DECIMAL(38, 9)), 2) AS low,
           round(try_cast(salary_to / rate AS DECIMAL(38, 9)), 2) AS high
    FROM coded c
    LEFT JOIN usable_rate_documents USING (run_date)
    LEFT JOIN exchange_rates quoted ON quoted.run_date = c.run_date AND quoted.currency = code
    LEFT JOIN fallback_rates fallback ON fallback.currency = code
)
SELECT seq, rate AS per_usd, low::DOUBLE AS salary_usd_from, high::DOUBLE AS salary_usd_to,
       coalesce(round((low + high) * 0.5, 2), low, high)::DOUBLE AS salary_usd_mid
FROM converted
