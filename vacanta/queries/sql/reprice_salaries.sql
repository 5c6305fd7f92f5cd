-- uses: job_facts, exchange_rates
WITH stated AS (
    SELECT *, regexp_replace(upper(salary_currency),
                             '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS code
    FROM job_facts
    WHERE salary_from IS NOT NULL OR salary_to IS NOT NULL
), converted AS (
    SELECT job_id, run_date, per_usd, salary_usd_mid AS stored_usd_mid,
           round(try_cast(salary_from / per_usd AS DECIMAL(38, 9)), 2) AS low,
           round(try_cast(salary_to / per_usd AS DECIMAL(38, 9)), 2) AS high
    FROM stated
    ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE NOT is_fallback) quoted
           ON currency = code AND published_on >= run_date
)
SELECT job_id, run_date AS rate_date, per_usd,
       low::DOUBLE AS salary_usd_from, high::DOUBLE AS salary_usd_to,
       coalesce(round((low + high) * 0.5, 2), low, high)::DOUBLE AS salary_usd_mid, stored_usd_mid
FROM converted
