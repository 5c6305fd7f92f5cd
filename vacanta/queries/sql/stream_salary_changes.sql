-- uses: first_sightings
SELECT external_id, run_date,
       lag(run_date) OVER posting AS previous_date,
       lag(salary_from) OVER posting AS old_from,
       lag(salary_to) OVER posting AS old_to,
       lag(salary_currency) OVER posting AS old_currency,
       salary_from AS new_from, salary_to AS new_to, salary_currency AS new_currency
FROM first_sightings
WINDOW posting AS (PARTITION BY external_id ORDER BY run_date)
QUALIFY previous_date IS NOT NULL
    AND (old_from, old_to, old_currency) IS DISTINCT FROM (new_from, new_to, new_currency)
