-- uses: skill_mentions
WITH roles AS (
    SELECT employer, first(role_category ORDER BY jobs DESC, role_category) AS main_role
    FROM (
        SELECT lower(company) AS employer, role_category, count(*) AS jobs
        FROM job_facts
        WHERE role_category IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY employer
), leaders AS (
    SELECT employer, list(skill ORDER BY jobs DESC, skill)[:3] AS leaders
    FROM (
        SELECT lower(company) AS employer, skill, count(*) AS jobs FROM skill_mentions GROUP BY ALL
    )
    GROUP BY employer
)
SELECT employer,
       count(*) AS jobs,
       count(DISTINCT external_id) AS postings,
       count(DISTINCT location) AS locations,
       min(published_at) AS first_published_at,
       max(published_at) AS last_published_at,
       any_value(main_role) AS main_role,
       count(*) FILTER (remote_type = 'remote') / count(*) AS remote_share,
       median(salary) AS median_usd,
       coalesce(any_value(leaders), []) AS top_skills
FROM (SELECT *, lower(company) AS employer FROM job_facts WHERE company <> '')
LEFT JOIN roles USING (employer)
LEFT JOIN leaders USING (employer)
GROUP BY employer
