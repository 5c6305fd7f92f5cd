-- uses: salaries_usd
SELECT coalesce(nullif(
           regexp_replace(upper(salary_currency),
                          '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
           ''), 'unknown') AS currency,
       count(*) AS salaries,
       count(*) - count(per_usd) AS unconverted,
       min(run_date) FILTER (per_usd IS NULL) AS first_run_date,
       max(run_date) FILTER (per_usd IS NULL) AS last_run_date
FROM raw_postings JOIN salaries_usd USING (seq)
WHERE coalesce(salary_from, salary_to) IS NOT NULL
GROUP BY currency
HAVING unconverted > 0
