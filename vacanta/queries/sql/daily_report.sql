-- uses: skill_mentions
WITH leaders AS (
    SELECT collected_on, list(skill ORDER BY jobs DESC, skill)[:5] AS leaders
    FROM (SELECT collected_on, skill, count(*) AS jobs FROM skill_mentions GROUP BY ALL)
    GROUP BY collected_on
)
SELECT collected_on AS report_date,
       count(*) AS new_jobs,
       count(DISTINCT company) AS employers,
       count(*) FILTER (role_category = 'Data Analyst') AS analyst_jobs,
       count(*) FILTER (role_category = 'Data Engineer') AS engineer_jobs,
       count(*) FILTER (role_category = 'ML Engineer') AS ml_jobs,
       new_jobs - analyst_jobs - engineer_jobs - ml_jobs AS other_jobs,
       count(*) FILTER (remote_type = 'remote') AS remote_jobs,
       median(salary) AS median_usd,
       coalesce(any_value(leaders), []) AS top_skills
FROM job_facts LEFT JOIN leaders USING (collected_on)
WHERE collected_on IS NOT NULL
GROUP BY collected_on
