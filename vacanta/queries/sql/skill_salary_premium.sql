-- uses: job_facts
SELECT skill, count(*) AS jobs, median(salary) AS median_usd, median(ratio) AS premium
FROM (
    SELECT salary, salary / median(salary) OVER (PARTITION BY role_category, seniority) AS ratio,
           unnest(skill_set) AS skill
    FROM job_facts
    WHERE salary IS NOT NULL
)
GROUP BY skill
HAVING jobs >= 10
