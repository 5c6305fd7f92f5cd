-- uses: job_facts
WITH compared AS (
    SELECT *, CASE WHEN count(salary) OVER peers >= 5 THEN median(salary) OVER peers END AS typical
    FROM job_facts
    WINDOW peers AS (PARTITION BY role_category, seniority)
)
SELECT job_id,
       (salary_from > salary_to) IS TRUE AS swapped,
       (salary_from > 0 AND salary_to > 10 * salary_from) IS TRUE AS wide,
       coalesce(salary_from, salary_to) IS NOT NULL AND salary_currency IS NULL AS no_currency,
       (salary > 5 * typical OR 5 * salary < typical) IS TRUE AS outlier,
       typical AS peer_median_usd
FROM compared
WHERE swapped OR wide OR no_currency OR outlier
